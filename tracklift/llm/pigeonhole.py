"""Hamming-distance self-join of 64-bit fingerprints, using the general pigeonhole principle (Qin et al., 2018).

The bits are split into parts, each with a threshold of at least -1. If the sum of (threshold + 1) over all parts
exceeds the maximum distance, every matching pair is within the threshold in at least one part. Thresholds can
therefore be allocated per fingerprint, avoiding the parts where it would produce many candidates.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, col, lit, posexplode

from tracklift.llm.joins import salted_join

FINGERPRINT_BITS = 64

# Approximate cost of shuffling one row, relative to verifying one candidate.
ROW_COST = 30

# Candidate counts are estimated from exact histograms over chunks of a part, each at most this many bits wide.
HISTOGRAM_BITS = 11

MAX_PROBES_PER_BATCH = 1 << 18


def find_close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all (``low``, ``high``) pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    ``fingerprints`` is scanned several times, so it should be materialized. Estimates affect only performance: every
    candidate is verified and no pair is missed. Skewed join keys are salted across several tasks.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_search(fingerprints, max_distance)
    index = fingerprints.select(
        _explode_signatures(plan.masks).alias("part", "signature"),
        col("fingerprint").alias("high"),
    )
    probes = fingerprints.mapInArrow(
        plan.probes, "part INT, signature BIGINT, low BIGINT"
    )
    return (
        salted_join(
            index, probes, ["part", "signature"], spread_by=["high"], how="inner"
        )
        .filter(
            (col("low") < col("high"))
            & (bit_count(col("low").bitwiseXOR(col("high"))) <= max_distance)
        )
        .select("low", "high")
        .distinct()
    )


@dataclass(frozen=True)
class Histogram:
    """Fraction of fingerprints at each Hamming distance from each observed value, over the bits in ``mask``."""

    mask: int
    values: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, mask: int, values: np.ndarray, counts: np.ndarray, max_distance: int
    ) -> "Histogram":
        distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
        distance_counts = [
            np.where(distances == distance, counts, 0).sum(axis=1)
            for distance in range(max_distance + 1)
        ]
        return cls(mask, values, np.stack(distance_counts, axis=1) / counts.sum())


@dataclass(frozen=True)
class SearchPlan:
    """The parts to search and their histograms. The full fingerprint is appended as a fallback part."""

    size: int
    max_distance: int
    parts: list[list[int]]
    histograms: list[list[Histogram]]

    @property
    def searched_bits(self) -> list[list[int]]:
        return [*self.parts, list(range(FINGERPRINT_BITS))]

    @property
    def masks(self) -> list[int]:
        return [_build_bitmask(bits) for bits in self.searched_bits]

    def estimated_costs(self, fingerprints: np.ndarray, part: int) -> np.ndarray:
        """Estimate each fingerprint's verification and probe cost in ``part`` at thresholds -1 to ``max_distance``."""
        candidate_counts = np.zeros((len(fingerprints), self.max_distance + 1))
        candidate_counts[:, 0] = self.size
        for histogram in self.histograms[part]:
            fractions = histogram.shares[
                np.searchsorted(histogram.values, fingerprints & histogram.mask)
            ]
            for distance in reversed(range(self.max_distance + 1)):
                candidate_counts[:, distance] = (
                    candidate_counts[:, : distance + 1] * fractions[:, distance::-1]
                ).sum(axis=1)
        probe_counts = [
            float(_hamming_ball_size(len(self.parts[part]), radius))
            for radius in range(self.max_distance + 1)
        ]
        return np.pad(
            candidate_counts.cumsum(axis=1) + ROW_COST * np.array(probe_counts),
            ((0, 0), (1, 0)),
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one row of per-part thresholds for each fingerprint.

        A fingerprint with too many candidates in every part falls back to probing all its possible neighbours
        directly, which bounds its cost regardless of how many near-duplicates it has.
        """
        costs = [
            self.estimated_costs(fingerprints, part) for part in range(len(self.parts))
        ]
        thresholds, cost = allocate_thresholds(costs)
        use_fallback = cost > float(
            ROW_COST * _hamming_ball_size(FINGERPRINT_BITS, self.max_distance)
        )
        thresholds[use_fallback] = -1
        return np.column_stack(
            [thresholds, np.where(use_fallback, self.max_distance, -1)]
        )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every signature within the allocated threshold for each fingerprint and part."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part, (bits, thresholds) in enumerate(
                zip(self.searched_bits, self.thresholds(fingerprints).T)
            ):
                for distance in range(thresholds.max(initial=-1) + 1):
                    yield from _generate_probes(
                        part, bits, distance, fingerprints[thresholds >= distance]
                    )


def plan_search(fingerprints: DataFrame, max_distance: int) -> SearchPlan:
    """Build a search plan from two passes over all fingerprints, each collecting statistics of bounded size."""
    bit_pair_counts = (
        fingerprints.mapInArrow(_count_bit_pairs, "cell INT, count BIGINT")
        .groupBy("cell")
        .sum("count")
    )
    totals = np.zeros(FINGERPRINT_BITS * FINGERPRINT_BITS + 1)
    cells, counts = (column.to_numpy() for column in bit_pair_counts.toArrow().columns)
    totals[cells] = counts
    size = int(totals[-1])
    parts = group_correlated_bits(
        totals[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(size, 1),
        part_count(size, max_distance),
    )

    chunks = [
        np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS)) for bits in parts
    ]
    masks = [
        [_build_bitmask(chunk.tolist()) for chunk in part_chunks]
        for part_chunks in chunks
    ]
    all_masks = [mask for part_masks in masks for mask in part_masks]
    value_counts = (
        fingerprints.select(_explode_signatures(all_masks).alias("piece", "value"))
        .groupBy("piece", "value")
        .count()
        .toArrow()
    )
    chunk_ids, values, counts = (
        column.to_numpy() for column in value_counts.sort_by("value").columns
    )
    histograms = {
        mask: Histogram.of(
            mask,
            values[chunk_ids == chunk_id],
            counts[chunk_ids == chunk_id],
            max_distance,
        )
        for chunk_id, mask in enumerate(all_masks)
    }
    return SearchPlan(
        size,
        max_distance,
        parts,
        [[histograms[mask] for mask in part_masks] for part_masks in masks],
    )


def part_count(size: int, max_distance: int) -> int:
    """Return the lowest-cost number of parts for ``size`` random fingerprints. Large corpora need fewer, wider parts."""

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        num_probes = sum(
            _hamming_ball_size(width, (max_distance + 1 + part) // count - 1)
            for part in range(count)
        )
        return ROW_COST * (count + num_probes) + num_probes * size / 2**width

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` evenly sized parts, given the fraction of fingerprints with each bit pair set.

    Each part starts with the most biased remaining bit and greedily adds the most correlated ones. Concentrating the
    skew in a few parts lets the affected fingerprints allocate their thresholds to the other parts.
    """
    means = cooccurrence.diagonal()
    stddevs = np.sqrt(means * (1 - means))
    scale = np.outer(stddevs, stddevs)
    correlation = np.divide(
        abs(cooccurrence - np.outer(means, means)),
        scale,
        np.ones_like(scale),
        where=scale > 0,
    )
    remaining = np.argsort(stddevs, kind="stable").tolist()
    parts = []
    for part in range(count):
        bits = [remaining.pop(0)]
        while len(bits) < (FINGERPRINT_BITS + count - 1 - part) // count:
            bits.append(
                remaining.pop(correlation[np.ix_(remaining, bits)].sum(axis=1).argmax())
            )
        parts.append(bits)
    return parts


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's optimal thresholds and their total cost, using dynamic programming over the parts.

    ``costs`` holds one array per part, with a row per fingerprint and a column per threshold from -1 to the maximum
    distance. The allocation satisfies ``sum(threshold + 1) == max_distance + 1``.
    """
    rows = np.arange(len(costs[0]))
    budget = costs[0].shape[1] - 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : allocated + 1] + min_costs[:, allocated::-1]
            for allocated in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(len(rows), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[rows, remaining])
        remaining = remaining - allocations[-1]
    return (
        np.stack([remaining, *reversed(allocations)], axis=1) - 1,
        min_costs[:, budget],
    )


def _generate_probes(
    part: int, bits: list[int], distance: int, fingerprints: np.ndarray
) -> Iterator[pa.RecordBatch]:
    flip_masks = np.array(
        [_build_bitmask(flipped_bits) for flipped_bits in combinations(bits, distance)],
        np.int64,
    )
    for batch in np.array_split(
        fingerprints, len(fingerprints) * len(flip_masks) // MAX_PROBES_PER_BATCH + 1
    ):
        signatures = ((batch & _build_bitmask(bits))[:, None] ^ flip_masks).ravel()
        parts = np.full(len(signatures), part, np.int32)
        yield pa.record_batch(
            {
                "part": parts,
                "signature": signatures,
                "low": batch.repeat(len(flip_masks)),
            }
        )


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count how often each pair of bits is set together. The last cell holds the number of fingerprints."""
    counts = np.zeros(FINGERPRINT_BITS * FINGERPRINT_BITS + 1, np.int64)
    for batch in batches:
        bits = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
        ).astype(np.float64)
        counts += np.append(bits.T @ bits, len(bits)).astype(np.int64)
    yield pa.record_batch(
        {"cell": np.arange(len(counts), dtype=np.int32), "count": counts}
    )


def _explode_signatures(masks: Sequence[int]) -> Column:
    """Explode a fingerprint into one row per mask, holding the mask index and the masked value."""
    return posexplode(
        array([col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks])
    )


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    """Return the number of ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, distance) for distance in range(radius + 1))
