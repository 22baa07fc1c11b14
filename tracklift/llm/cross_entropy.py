"""Score each document's similarity to a target corpus by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are fitted, one on the target and one on all documents. They share the same order, smoothing,
effective size and vocabulary (every word in the corpus). Nothing is pruned, so the models grow with the corpus and
stay distributed:

- Frequent bigrams and words are counted first. This fixed-size table is sent to every task, which scores the
  frequent bigrams map-side, so hot keys are never shuffled.
- All other bigrams are shuffled so that one shard counts and scores every occurrence of a given bigram. If its
  second word is also rare, that word is the partition key, so the shard can count the word as well.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from tracklift.execution import get_shuffle_partitions
from tracklift.llm.bigrams import (
    WORD_MASK,
    FrequentCounts,
    extract_bigrams,
    count_frequent_ngrams,
    iter_blocks,
)
from tracklift.llm.blocks import offsets_to_segment_ids, sum_segments
from tracklift.llm.corpus import sanitize_text
from tracklift.llm.packets import PACKET_SCHEMA, apply_per_shard, pack, unpack_records

TOKENS_PER_SHARD = 2_000_000

# Each block emits one packet per shard, so larger blocks put more records in each packet.
SHUFFLE_BLOCK_BYTES = 4 << 20

# Fixed-point scale for losses, in units per bit. Integer sums are independent of the summation order.
LOSS_SCALE = 2**20

# Fields of the two shuffled record types.
OCCURRENCE_FIELDS = ("doc_id", "in_target", "bigram")
SUM_FIELDS = ("doc_id", "n_tokens", "target", "background")

# Represents a null doc_id in shuffled records.
NULL_ID_SENTINEL = -(2**63)


def cross_entropy_difference(
    documents_df: DataFrame,
    in_target: Column,
    context_prior: float = 200.0,
    shared_weight: float = 0.1,
    frequent_keys: int = 200_000,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Score documents, returning only ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``.

    ``in_target`` selects the target model's training rows; null is treated as false. Losses are in bits per token,
    and ``score`` is target loss minus background loss, so lower means more similar to the target. Tokens are scored
    with leave-one-out counts, so a document gains little from being in the target itself.

    Bigram probabilities are smoothed toward unigram probabilities with ``context_prior`` pseudo-counts per context.
    Unigram probabilities are interpolated with the corpus-wide frequency, which has weight ``shared_weight``.
    ``frequent_keys`` and ``sample_rows`` only control which counts are sent to every task and do not affect the result.

    Tokens are the words plus an end-of-text marker, so a null or empty text has one token. Rows with the same
    ``doc_id``, including null, are scored as one document. If the target is empty, both models are identical and all
    scores are 0.
    """
    if context_prior <= 0 or not 0 < shared_weight <= 1:
        raise ValueError(
            "context_prior must be positive, and shared_weight above 0 and at most 1"
        )
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    input_df = documents_df.select(
        doc_id, sanitize_text(), in_target.eqNullSafe(True)
    ).toDF("doc_id", "text", "in_target")
    frequent_counts = count_frequent_ngrams(input_df, frequent_keys, sample_rows)
    num_shards = max(
        get_shuffle_partitions(documents_df.sparkSession),
        int(frequent_counts.tokens[1]) // TOKENS_PER_SHARD,
    )
    models = BigramModelPair(frequent_counts, num_shards, context_prior, shared_weight)
    packets_df = input_df.mapInArrow(models.deal_out, PACKET_SCHEMA)
    scored_df = apply_per_shard(
        packets_df, num_shards, models.score_shard, PACKET_SCHEMA
    )
    totals_df = apply_per_shard(
        scored_df,
        num_shards,
        _merge_partial_sums,
        ", ".join(f"{name} BIGINT" for name in SUM_FIELDS),
    )
    loss_divisor = col("n_tokens") * LOSS_SCALE
    return totals_df.select(
        nullif("doc_id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "n_tokens",
        (col("target") / loss_divisor).alias("target_loss"),
        (col("background") / loss_divisor).alias("background_loss"),
        ((col("target") - col("background")) / loss_divisor).alias("score"),
    )


@dataclass(frozen=True)
class BigramModelPair:
    frequent: FrequentCounts
    shards: int
    context_prior: float
    shared_weight: float

    def deal_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield shuffle packets of per-document partial sums for frequent bigrams and occurrences of rare ones."""
        for block in iter_blocks(batches, SHUFFLE_BLOCK_BYTES):
            doc_ids = block["doc_id"].to_numpy()
            in_target = block["in_target"].to_numpy(zero_copy_only=False)
            bigrams, offsets = extract_bigrams(block["text"])
            words = bigrams & WORD_MASK
            bigram_slots = self.frequent.bigrams.find(bigrams)
            word_slots = self.frequent.words.find(words)

            frequent_idx = np.flatnonzero(bigram_slots >= 0)
            losses = self._summed_losses(
                self.frequent.bigrams.counts[:, bigram_slots[frequent_idx]],
                self.frequent.words.counts[:, word_slots[frequent_idx]],
                in_target,
                np.searchsorted(frequent_idx, offsets),
            )
            yield self._packed_by_document(
                np.column_stack([doc_ids, np.diff(offsets), *losses])
            )

            rare_idx = np.flatnonzero(bigram_slots < 0)
            row_idx = offsets_to_segment_ids(offsets)[rare_idx]
            shard_keys = np.where(word_slots >= 0, bigrams, words)[rare_idx]
            yield pack(
                np.column_stack(
                    [doc_ids[row_idx], in_target[row_idx], bigrams[rare_idx]]
                ),
                shard_keys,
                self.shards,
            )

    def score_shard(self, packets: pa.Table) -> pa.Table:
        """Count one shard's bigrams and rare words, and return partial loss sums keyed by document."""
        doc_ids, in_target, bigrams = unpack_records(packets, len(OCCURRENCE_FIELDS)).T
        bigram_codes, _, bigram_counts = _count_keys(bigrams, in_target == 1)
        word_codes, words, word_counts = _count_keys(
            bigrams & WORD_MASK, in_target == 1
        )
        slots = self.frequent.words.find(words)
        word_counts = np.where(
            slots >= 0, self.frequent.words.counts[:, slots], word_counts
        )

        offsets = _find_group_offsets(doc_ids, in_target)
        doc_ids = doc_ids[offsets[:-1]]
        in_target = in_target[offsets[:-1]]
        losses = self._summed_losses(
            bigram_counts[:, bigram_codes],
            word_counts[:, word_codes],
            in_target,
            offsets,
        )
        partial_sums = np.column_stack([doc_ids, np.zeros_like(doc_ids), *losses])
        return pa.table(
            self._packed_by_document(
                np.vstack([partial_sums, unpack_records(packets, len(SUM_FIELDS))])
            )
        )

    def _packed_by_document(self, partial_sums: np.ndarray) -> pa.RecordBatch:
        totals = _sum_by_document(partial_sums)
        return pack(totals, totals[:, 0], self.shards)

    def _summed_losses(
        self,
        bigram_counts: np.ndarray,
        word_counts: np.ndarray,
        in_target: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fixed-point target and background loss sums for each segment of tokens.

        A bigram probability is normalized by its context count. Each word in a text, including the boundary, is the
        context of one bigram and the second word of another, so normalizing by the word count gives the same sum.
        """
        target_tokens, corpus_tokens = self.frequent.tokens
        shared_prob = self.shared_weight * word_counts[1] / corpus_tokens

        def sum_model_losses(model_idx: int, held_out: np.ndarray | int) -> np.ndarray:
            model_tokens = self.frequent.tokens[model_idx]
            scale = (target_tokens or corpus_tokens) / model_tokens
            bigram_count = bigram_counts[model_idx] - held_out
            word_count = word_counts[model_idx] - held_out
            unigram_prob = shared_prob + (
                1 - self.shared_weight
            ) * word_count / np.maximum(model_tokens - held_out, 1)
            losses = np.log2(
                (scale * word_count + self.context_prior)
                / (scale * bigram_count + self.context_prior * unigram_prob)
            )
            return sum_segments(np.rint(losses * LOSS_SCALE).astype(np.int64), offsets)

        background_loss = sum_model_losses(1, 1)
        return (
            sum_model_losses(0, np.repeat(in_target, np.diff(offsets)))
            if target_tokens
            else background_loss
        ), background_loss


def _count_keys(
    keys: np.ndarray, in_target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize ``keys`` and return the codes, the unique keys, and their target and corpus counts."""
    codes, unique_keys = pd.factorize(keys)
    counts = [
        np.bincount(subset, minlength=len(unique_keys))
        for subset in (codes[in_target], codes)
    ]
    return codes, unique_keys, np.stack(counts)


def _find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of groups of consecutive rows with equal values in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def _sum_by_document(partial_sums: np.ndarray) -> np.ndarray:
    partial_sums = partial_sums[np.argsort(partial_sums[:, 0])]
    offsets = _find_group_offsets(partial_sums[:, 0])
    return np.column_stack(
        [partial_sums[offsets[:-1], 0], sum_segments(partial_sums[:, 1:], offsets)]
    )


def _merge_partial_sums(packets: pa.Table) -> pa.Table:
    return pa.table(
        list(_sum_by_document(unpack_records(packets, len(SUM_FIELDS))).T),
        list(SUM_FIELDS),
    )
