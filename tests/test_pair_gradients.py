"""Test gradients computed from score histograms against brute-force sums over all pairs."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tracklift.models.pair_gradients import (
    LEVELS_PER_UNIT,
    MAX_STEP,
    compute_newton_steps,
    compute_pair_gradients,
)


def reference_pair_gradients(
    levels: np.ndarray, relevant: np.ndarray, by_ndcg: bool
) -> tuple[np.ndarray, np.ndarray]:
    discounts = 1 / np.log2(np.arange(len(levels)) + 2)
    rank_ranges = [
        range((levels > level).sum(), (levels >= level).sum()) for level in levels
    ]
    lambdas = np.zeros(len(levels))
    hessians = np.zeros(len(levels))
    for pos, neg in itertools.product(
        np.flatnonzero(relevant), np.flatnonzero(~relevant)
    ):
        dcg_deltas = [
            abs(discounts[a] - discounts[b])
            for a in rank_ranges[pos]
            for b in rank_ranges[neg]
            if a != b
        ]
        weight = (
            np.mean(dcg_deltas) / discounts[: relevant.sum()].sum() if by_ndcg else 1
        )
        misorder_prob = 1 / (1 + np.exp((levels[pos] - levels[neg]) / LEVELS_PER_UNIT))
        lambdas[[pos, neg]] += weight * misorder_prob, -weight * misorder_prob
        hessians[[pos, neg]] += weight * misorder_prob * (1 - misorder_prob)
    return lambdas, hessians


@pytest.mark.parametrize("by_ndcg", [False, True])
@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.lists(
        st.tuples(st.sampled_from([-300, -1, 0, 0, 1, 40, 290]), st.booleans()),
        min_size=1,
        max_size=24,
    )
)
def test_histogram_gradients_match_brute_force(by_ndcg, tracks):
    levels, relevant = np.array(tracks).T
    bins, bin_indices, counts = np.unique(
        np.array(tracks), axis=0, return_inverse=True, return_counts=True
    )

    actual = compute_pair_gradients(bins[:, 0], bins[:, 1] == 1, counts, by_ndcg)

    for per_bin, expected in zip(
        actual, reference_pair_gradients(levels, relevant == 1, by_ndcg)
    ):
        np.testing.assert_allclose(per_bin[bin_indices], expected, atol=1e-12)


def test_large_tie_groups_use_mean_discount():
    counts = np.array([50_000, 1_950_000])
    discounts = 1 / np.log2(np.arange(counts.sum()) + 2)
    ndcg_delta = (discounts[:50_000].mean() - discounts[50_000:].mean()) / discounts[
        :50_000
    ].sum()

    lambdas, _ = compute_pair_gradients(
        np.array([LEVELS_PER_UNIT, 0]), np.array([True, False]), counts, by_ndcg=True
    )

    np.testing.assert_allclose(
        lambdas, ndcg_delta / (1 + np.e) * counts[::-1] * [1, -1], rtol=1e-3
    )


@pytest.mark.parametrize("by_ndcg", [False, True])
def test_newton_steps_are_bounded_for_huge_misordered_bins(by_ndcg):
    histogram = pa.table(
        {"level": [-2048, 2048], "relevance": [1, 0], "tracks": [10**12, 10**12]}
    )

    assert compute_newton_steps(histogram, by_ndcg)[
        "label"
    ].to_pylist() == pytest.approx([MAX_STEP, -MAX_STEP])


def test_single_class_group_has_zero_weight():
    histogram = pa.table({"level": [0, 5], "relevance": [1, 1], "tracks": [3, 4]})

    assert compute_newton_steps(histogram, by_ndcg=True)["weight"].to_pylist() == [0, 0]
