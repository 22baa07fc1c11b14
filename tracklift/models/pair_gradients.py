"""Pairwise ranking loss gradients over *all* relevant-irrelevant pairs in a list, without materializing the pairs.

A pair's logistic loss depends only on its score difference. With scores quantized to a uniform grid, the sum over all
of a track's pairs is a convolution of the opposite class's score histogram. Spark builds the histogram, so these
functions process at most a few thousand score bins per list, regardless of its length.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

LEVELS_PER_UNIT = 128
SCORE_LIMIT = 16
LEVEL_COUNT = 2 * SCORE_LIMIT * LEVELS_PER_UNIT + 1

# The Hessian is near zero for a badly misordered pair, so an undamped Newton step would be huge.
MAX_STEP = 10.0

# Number of segments for integrating over tied ranks. They are finest at the top, where the discount decays fastest.
_PIECES = 256


def compute_newton_steps(histogram: pa.Table, by_ndcg: bool) -> pa.Table:
    """Append the Newton step (``label``) and sample ``weight`` used to fit a tree.

    ``histogram`` holds one list's track counts (``tracks``) by ``level`` and ``relevance``.
    """
    level, relevance, counts = (
        histogram[name].to_numpy() for name in ("level", "relevance", "tracks")
    )
    neg_grad, hessian = compute_pair_gradients(level, relevance == 1, counts, by_ndcg)
    weight = np.maximum(hessian, np.abs(neg_grad) / MAX_STEP)
    label = np.divide(neg_grad, weight, out=np.zeros_like(neg_grad), where=weight > 0)
    return histogram.append_column("label", pa.array(label)).append_column(
        "weight", pa.array(weight)
    )


def compute_pair_gradients(
    level: np.ndarray, is_relevant: np.ndarray, counts: np.ndarray, by_ndcg: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-track negative gradient and Hessian of the loss for each histogram cell.

    With ``by_ndcg``, each pair is weighted by the change in nDCG from swapping its two tracks, averaged over all
    orderings of tied tracks.
    """
    bin_index = level - level.min()
    num_bins = bin_index.max() + 1
    relevant = np.bincount(bin_index, counts * is_relevant, num_bins)
    irrelevant = np.bincount(bin_index, counts * ~is_relevant, num_bins)
    score_diff = np.arange(1 - num_bins, num_bins) / LEVELS_PER_UNIT
    error_prob = 1 / (1 + np.exp(score_diff))

    if by_ndcg:
        bin_counts = relevant + irrelevant
        discount, tie_discount_diff = _compute_discount_stats(
            bin_counts.sum() - bin_counts.cumsum(), bin_counts
        )
        ideal_dcg = max(
            relevant.sum()
            * _compute_discount_stats(np.zeros(1), relevant.sum(keepdims=True))[0][0],
            1.0,
        )

    def sum_over_pairs(other_hist: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        if not by_ndcg:
            return np.convolve(kernel, other_hist, "valid")[bin_index]
        signed = kernel * np.sign(score_diff)
        untied = discount * np.convolve(signed, other_hist, "valid") - np.convolve(
            signed, other_hist * discount, "valid"
        )
        return (untied + tie_discount_diff * other_hist * kernel[num_bins - 1])[
            bin_index
        ] / ideal_dcg

    hessian = error_prob * (1 - error_prob)
    neg_grad = np.where(
        is_relevant,
        sum_over_pairs(irrelevant, error_prob),
        -sum_over_pairs(relevant, error_prob[::-1]),
    )
    return neg_grad, np.where(
        is_relevant,
        sum_over_pairs(irrelevant, hessian),
        sum_over_pairs(relevant, hessian),
    )


def _compute_discount_stats(
    offset: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean DCG discount and its mean pairwise difference for runs of ``length`` ranks after ``offset``."""
    edges = np.rint(np.geomspace(offset + 1, offset + length + 1, _PIECES + 1, axis=1))
    starts, ends = edges[:, :-1], edges[:, 1:]
    midpoints = np.maximum((starts + ends - 1) / 2, 1)
    segment_dcg = (ends - starts) / np.log2(midpoints + 1)
    n_after = edges[:, -1:] - ends
    n_before = starts - edges[:, :1]
    n_pairs = np.maximum(length * (length - 1) / 2, 1)
    return (
        segment_dcg.sum(axis=1) / np.maximum(length, 1),
        (segment_dcg * (n_after - n_before)).sum(axis=1) / n_pairs,
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
