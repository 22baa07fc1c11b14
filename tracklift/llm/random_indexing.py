"""Build word vectors by random indexing (Kanerva et al., 2000) in a single pass over a corpus.

Each word has a fixed, sparse random index vector with entries of 1 or -1. A word's vector is the sum of the index
vectors of its context words over all occurrences, so words with similar contexts get similar vectors. Words are
hashed into a fixed number of slots, which bounds the table size without dropping any word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklift.llm.blocks import block_slices, offsets_to_segment_ids, sum_segments
from tracklift.llm.corpus import sanitize_text
from tracklift.llm.words import WORDS_AND_SYMBOLS, split_words

INDEX_ENTRIES = 4
CONTEXT_RADIUS = 2

# Number of word vectors pooled at a time, which bounds their memory use regardless of text length.
WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per hash slot, or a zero vector for slots with no observed context."""

    vectors: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's word-vector mean and standard deviation, and mean cosine similarity of adjacent words.

        The last two distinguish repetitive text from text with a varied vocabulary. Texts with no words yield zeros.
        """
        slots, offsets = _hash_words_to_slots(texts, len(self.vectors))
        next_slots = np.roll(slots, -1)
        has_next = np.ones(len(slots) + 1, np.float32)
        has_next[offsets - 1] = 0
        sums = [
            np.zeros((len(texts), width))
            for width in (self.vectors.shape[1], self.vectors.shape[1], 1)
        ]
        for start in range(0, len(slots), WORDS_PER_BATCH):
            batch = slice(start, min(start + WORDS_PER_BATCH, len(slots)))
            vectors = self.vectors.take(slots[batch], axis=0)
            cosines = (
                np.einsum(
                    "ij,ij->i", vectors, self.vectors.take(next_slots[batch], axis=0)
                )
                * has_next[batch]
            )
            for total, values in zip(sums, (vectors, vectors**2, cosines[:, None])):
                total += sum_segments(values, offsets.clip(start, batch.stop) - start)
        means, mean_squares, mean_cosines = (
            total / np.maximum(np.diff(offsets), 1)[:, None] for total in sums
        )
        return np.hstack(
            [means, np.sqrt(np.maximum(mean_squares - means**2, 0)), mean_cosines]
        )


def fit_word_vectors(
    documents: DataFrame, num_slots: int = 1 << 16, num_dims: int = 32, seed: int = 0
) -> WordVectors:
    """Fit vectors on all words in the ``text`` column. Case is preserved, and a run of punctuation counts as a word.

    Each task accumulates integer sums in one table, so the result is independent of row order and partitioning.
    """
    rng = np.random.default_rng(seed)
    index_positions = rng.integers(
        num_dims, size=(INDEX_ENTRIES, num_slots), dtype=np.int16
    )
    dim_columns = [f"d{dimension}" for dimension in range(num_dims)]
    schema = ", ".join(
        f"{name} BIGINT" for name in ["slot", "neighbours", *dim_columns]
    )
    partial_sums = documents.select(sanitize_text()).mapInArrow(
        partial(_sum_contexts, index_positions, dim_columns), schema
    )
    totals = partial_sums.groupBy("slot").sum("neighbours", *dim_columns).toArrow()
    slots, context_counts, *sums = (column.to_numpy() for column in totals.columns)

    # Frequent words appear in every context. Subtract the mean context to keep what is distinctive about each word.
    sums = np.column_stack(sums)
    centred = sums - np.outer(
        context_counts, sums.sum(axis=0) / max(context_counts.sum(), 1)
    )
    vectors = np.zeros((num_slots, num_dims), np.float32)
    vectors[slots] = centred / np.maximum(
        np.linalg.norm(centred, axis=1, keepdims=True), 1e-6
    )
    return WordVectors(vectors)


def _hash_words_to_slots(
    texts: pa.Array, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WORDS_AND_SYMBOLS, lower=False)
    return (words.hashes() % num_slots).astype(np.intp), words.bounds


def _sum_contexts(
    places: np.ndarray, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum context vectors per slot. ``places`` has a row of positions per index entry; entries alternate 1 and -1."""
    num_slots, num_dims = places.shape[1], len(names)
    sums = np.zeros(num_slots * num_dims, np.int64)
    context_counts = np.zeros(num_slots, np.int64)
    for texts in (
        batch[0][rows] for batch in batches for rows in block_slices(batch[0])
    ):
        for target_slots, context_slots in _iter_context_pairs(
            *_hash_words_to_slots(texts, num_slots)
        ):
            np.add.at(context_counts, target_slots, 1)
            row_starts = target_slots * num_dims
            for entry, positions in enumerate(places):
                np.add.at(sums, row_starts + positions[context_slots], (-1) ** entry)
    used_slots = np.flatnonzero(context_counts)
    columns = dict(zip(names, sums.reshape(num_slots, num_dims)[used_slots].T.copy()))
    yield pa.record_batch(
        {"slot": used_slots, "neighbours": context_counts[used_slots], **columns}
    )


def _iter_context_pairs(
    words: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (target, context) word arrays for each direction and distance, without crossing text boundaries."""
    text_ids = offsets_to_segment_ids(offsets)
    for distance in range(1, CONTEXT_RADIUS + 1):
        in_same_text = text_ids[distance:] == text_ids[:-distance]
        left = words[:-distance][in_same_text]
        right = words[distance:][in_same_text]
        yield from ((left, right), (right, left))
