"""Integer encoding of corpus bigrams, and exact counts of the frequent ones."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tracklift.llm.blocks import BLOCK_BYTES, block_slices, offsets_to_segment_ids
from tracklift.llm.words import split_words

# A word ID is a 32-bit hash. A bigram key packs the context ID into the high bits and the word ID into the low bits.
WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1

# Sentinel word ID that marks the start and end of every text.
BOUNDARY = 0

BIGRAM, WORD = range(2)


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of bigram keys and per-text offsets. A text with n words has n + 1 bigrams."""
    words = split_words(texts)
    word_ids = (words.hashes() % WORD_MASK + 1).astype(np.int64)
    token_ids = np.insert(word_ids, words.bounds[1:], BOUNDARY)
    return np.roll(token_ids, 1) << WORD_BITS | token_ids, words.bounds + np.arange(
        len(words.bounds)
    )


def iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in block_slices(batch["text"], block_bytes)
    )


@dataclass(frozen=True)
class KeyCounts:
    """Per-key counts: row 0 for the target, row 1 for the full corpus. The last column totals all unlisted keys."""

    keys: pd.Index
    counts: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's column index in ``counts``, or -1 if not found."""
        return self.keys.get_indexer(keys)


@dataclass(frozen=True)
class FrequentCounts:
    """Exact corpus-wide counts of frequent bigrams and words, including the second word of each frequent bigram."""

    bigrams: KeyCounts
    words: KeyCounts

    @property
    def tokens(self) -> np.ndarray:
        """Total token counts for the target and the full corpus."""
        return self.words.counts.sum(axis=1)


def count_frequent_ngrams(
    df: DataFrame, max_keys: int, sample_rows: int
) -> FrequentCounts:
    """Find a sample's top ``max_keys`` bigrams and words, then count them in all of ``df`` (``text``, ``in_target``)."""
    sample_df = df.select("text").sample(
        min(sample_rows / max(df.count(), 1), 1.0), seed=0
    )
    top_keys = (
        sample_df.mapInArrow(_find_repeated_keys, "kind INT, key BIGINT, count BIGINT")
        .groupBy("kind", "key")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "kind", "key")
        .limit(max_keys)
        .toArrow()
    )
    keys = top_keys["key"].to_numpy()
    key_indexes = pd.Index(keys[top_keys["kind"].to_numpy() == BIGRAM]), pd.Index(
        np.unique(keys & WORD_MASK)
    )

    counts_df = df.mapInArrow(
        partial(_count_partition_keys, key_indexes),
        "kind INT, slot BIGINT, target BIGINT, everywhere BIGINT",
    )
    totals = counts_df.groupBy("kind", "slot").sum("target", "everywhere").toArrow()
    kinds, slots, *sums = (column.to_numpy() for column in totals.columns)
    tables = [
        KeyCounts(index, np.zeros((2, len(index) + 1), np.int64))
        for index in key_indexes
    ]
    for kind, table in enumerate(tables):
        table.counts[:, slots[kinds == kind]] = np.stack(sums)[:, kinds == kind]
    return FrequentCounts(*tables)


def _find_repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        bigrams, _ = extract_bigrams(block["text"])
        for kind, keys in ((BIGRAM, bigrams), (WORD, bigrams & WORD_MASK)):
            keys, counts = np.unique(keys, return_counts=True)
            key_counts = pa.record_batch(
                {
                    "kind": np.full(len(keys), kind, np.int32),
                    "key": keys,
                    "count": counts,
                }
            )
            yield key_counts.filter(counts > 1)


def _count_partition_keys(
    listed: tuple[pd.Index, pd.Index], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the ``listed`` keys in one partition, using fixed-size arrays regardless of the input size."""
    partition_counts = [np.zeros((2, len(index) + 1), np.int64) for index in listed]
    for block in iter_blocks(batches):
        bigrams, offsets = extract_bigrams(block["text"])
        in_target = block["in_target"].to_numpy(zero_copy_only=False)[
            offsets_to_segment_ids(offsets)
        ]
        for index, (target_counts, corpus_counts), keys in zip(
            listed, partition_counts, (bigrams, bigrams & WORD_MASK)
        ):
            slots = index.get_indexer(keys)
            np.add.at(target_counts, slots[in_target], 1)
            np.add.at(corpus_counts, slots, 1)
    for kind, (target_counts, corpus_counts) in enumerate(partition_counts):
        slots = np.flatnonzero(corpus_counts)
        kinds = np.full(len(slots), kind, np.int32)
        yield pa.record_batch(
            {
                "kind": kinds,
                "slot": slots,
                "target": target_counts[slots],
                "everywhere": corpus_counts[slots],
            }
        )
