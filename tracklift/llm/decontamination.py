"""Detect benchmark passages in a training corpus so that models are not trained on evaluation data.

Each task splits its documents into shards, builds a word-level FM-index per shard and searches it for every benchmark
window (word n-gram). The corpus is read once and never shuffled, so duplicates and skewed sources add no extra cost.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, pmod, xxhash64

from tracklift.functions.basics import make_struct
from tracklift.llm.blocks import (
    to_list_array,
    apply_block_udf,
    offsets_to_segment_ids,
    get_text_bytes,
    expand_struct,
)
from tracklift.llm.corpus import temp_column_name, sanitize_text
from tracklift.llm.fm_index import END, FMIndex
from tracklift.llm.words import WordBatch, split_words
from tracklift.sources.scratch import materialize

SHARD_BYTES = 2 << 20

# Target size of the benchmark block sent to the tasks. A larger benchmark is searched in multiple passes.
BENCHMARK_BLOCK_BYTES = 8 << 20

# Represents a run of out-of-vocabulary words or the end of a document. Benchmark word IDs start after this value.
OTHER_SYMBOL = END + 1

SPANS_TYPE = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, first_word: BIGINT, end_word: BIGINT>>"
)
FINDINGS_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans {SPANS_TYPE}"
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shard_bytes: int = SHARD_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the passages of ``text`` that match a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of letters and digits, compared after ASCII lowercasing. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. Adds ``n_words``; ``n_hit``, the number of words covered by
    a match; ``item_ids``, sorted as strings; and ``spans``, the matches as end-exclusive code point and word offsets,
    with overlapping or adjacent matches merged. Use ``spans.replace_spans`` to remove them.

    Null or empty text has no words and no matches, and an item without words matches nothing. Duplicate item IDs
    are listed once, and a null ID is listed as an empty string.
    """
    findings_col = temp_column_name("findings")
    findings_df = _with_findings(
        documents,
        findings_col,
        benchmark,
        window_words,
        shard_bytes,
        benchmark_block_bytes,
    )
    return expand_struct(findings_df, col(findings_col)).drop(findings_col)


def is_contaminated(n_hit: Column, n_words: Column, words_per_hit: int = 20) -> Column:
    """Return whether a document has matches that cover at least ``1 / words_per_hit`` of its words."""
    return (n_hit > 0) & (n_hit * words_per_hit >= n_words)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """Filter out contaminated documents, preserving the input columns. Rows with null or empty text are kept."""
    findings_col = temp_column_name("findings")
    findings_df = _with_findings(
        documents,
        findings_col,
        benchmark,
        window_words,
        SHARD_BYTES,
        BENCHMARK_BLOCK_BYTES,
    )
    return findings_df.filter(
        ~is_contaminated(
            col(findings_col)["n_hit"], col(findings_col)["n_words"], words_per_hit
        )
    ).drop(findings_col)


def _with_findings(
    documents: DataFrame,
    findings_col: str,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add the findings as the struct column ``findings_col``, scanning the documents once per benchmark block."""
    items = benchmark.select(
        sanitize_text(col("item_id").cast("string")), sanitize_text()
    ).toDF("item_id", "text")
    items = items.distinct()
    item_bytes = items.agg(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).first()[0]
    num_passes = math.ceil((item_bytes or 1) / block_bytes)

    findings_df = documents.withColumn(
        findings_col,
        make_struct(
            item_ids=array().cast("ARRAY<STRING>"), spans=array().cast(SPANS_TYPE)
        ),
    )
    inputs = sanitize_text(), col(findings_col)["item_ids"], col(findings_col)["spans"]
    for pass_index in range(num_passes):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_index
        ).toArrow()
        search = partial(_search_shard, Windows.of(block, window_words))
        previous_df = materialize(findings_df) if pass_index else findings_df
        findings_df = previous_df.withColumn(
            findings_col,
            apply_block_udf(search, FINDINGS_SCHEMA, *inputs, block_bytes=shard_bytes),
        )
    return findings_df


@dataclass(frozen=True)
class Windows:
    """Distinct benchmark windows encoded as rows of word IDs, with the items that contain each window."""

    vocabulary: pa.Array
    phrases: np.ndarray
    lengths: np.ndarray
    items: pa.ListArray
    item_ids: list[str]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "Windows":
        words = split_words(items["text"].combine_chunks())
        encoded = words.spellings.dictionary_encode()
        symbols = encoded.indices.to_numpy() + OTHER_SYMBOL + 1
        item_indices = offsets_to_segment_ids(words.bounds)
        positions = np.arange(len(symbols))
        first_word = words.bounds[item_indices]
        last_word = words.bounds[item_indices + 1] - 1
        ends = np.flatnonzero(
            (positions - first_word >= window_words - 1) | (positions == last_word)
        )

        ngrams = np.empty((len(ends), window_words), np.int32)
        for lag in range(window_words):
            ngrams[:, -1 - lag] = np.where(
                ends - lag >= first_word[ends],
                symbols.take(ends - lag, mode="clip"),
                END,
            )
        phrases, window_ids = np.unique(ngrams, axis=0, return_inverse=True)
        order = np.argsort(window_ids)
        items_by_window = to_list_array(
            item_indices[ends][order],
            np.searchsorted(window_ids[order], np.arange(len(phrases) + 1)),
        )
        return cls(
            encoded.dictionary,
            phrases,
            (phrases != END).sum(axis=1),
            items_by_window,
            items["item_id"].to_pylist(),
        )

    def occurrences(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the window ID and starting word index of each match in a shard."""
        symbols = (
            pc.index_in(words.spellings, self.vocabulary).fill_null(-1).to_numpy()
            + OTHER_SYMBOL
            + 1
        )
        word_indices = np.insert(np.arange(len(symbols)), words.bounds[1:], 0)
        symbols = np.insert(symbols, words.bounds[1:], OTHER_SYMBOL)
        indexed_positions = np.flatnonzero(
            (symbols != OTHER_SYMBOL) | (np.roll(symbols, 1) != OTHER_SYMBOL)
        )
        window_ids, starts = FMIndex(
            symbols[indexed_positions], len(self.vocabulary) + OTHER_SYMBOL + 1
        ).occurrences(self.phrases)
        return window_ids, word_indices[indexed_positions[starts]]


def _search_shard(
    windows: Windows,
    texts: pa.Array,
    earlier_ids: pa.ListArray,
    earlier_spans: pa.ListArray,
) -> dict:
    """Search one shard and merge its findings with those from previous passes."""
    words = split_words(texts)
    window_ids, match_starts = windows.occurrences(words)
    doc_indices = np.searchsorted(words.bounds, match_starts, side="right") - 1

    item_ids = [set(ids) for ids in earlier_ids.to_pylist()]
    matched_docs, matched_windows = np.unique(
        np.stack([doc_indices, window_ids]), axis=1
    )
    for doc_index, items in zip(
        matched_docs, windows.items.take(matched_windows).to_pylist()
    ):
        item_ids[doc_index].update(windows.item_ids[item] for item in items)

    flat_spans = earlier_spans.flatten()
    doc_offsets = np.repeat(words.bounds[:-1], earlier_spans.value_lengths().to_numpy())
    ends = np.append(
        match_starts + windows.lengths[window_ids],
        flat_spans.field("end_word").to_numpy() + doc_offsets,
    )
    starts = np.append(
        match_starts, flat_spans.field("first_word").to_numpy() + doc_offsets
    )
    doc_indices, starts, ends = _merged(starts, ends, words.bounds)
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
        "item_ids": [sorted(ids) for ids in item_ids],
        "spans": _build_spans(texts, words, doc_indices, starts, ends),
    }


def _merged(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges per document and return their document indices, starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    doc_indices = np.searchsorted(bounds, starts, side="right") - 1
    is_new_span = (np.diff(doc_indices, prepend=-1) > 0) | (
        starts > np.roll(max_ends, 1)
    )
    return (
        doc_indices[is_new_span],
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    )


def _build_spans(
    texts: pa.Array,
    words: WordBatch,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    data, text_bounds = get_text_bytes(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    doc_starts, char_starts, char_ends = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (
            text_bounds[doc_indices],
            words.starts[starts],
            words.ends[ends - 1],
        )
    )
    fields = [
        char_starts - doc_starts,
        char_ends - doc_starts,
        starts - words.bounds[doc_indices],
        ends - words.bounds[doc_indices],
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "end_word"]
    )
    return to_list_array(spans, np.searchsorted(doc_indices, np.arange(len(texts) + 1)))
