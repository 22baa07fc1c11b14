"""Exact Shapley values for models made of linear terms and trees, vectorized over batches of rows.

Uses the path-dependent TreeSHAP formulation (Lundberg et al., 2020): a leaf contributes its value times the fraction of
training rows that would reach it given a subset of known features. This is a product with one factor per feature on the
path, so each Shapley value is the integral of a low-degree polynomial, computed exactly by Gauss-Legendre quadrature.
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle


@dataclass(frozen=True)
class Turn:
    """A split on a decision path: the vector index, threshold, branch taken and fraction of rows in that branch."""

    slot: int
    threshold: float
    goes_left: bool
    share: float


@dataclass(frozen=True)
class Leaf:
    value: float
    path: tuple[Turn, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A model that predicts ``intercept + coefficients . x`` plus the values of the leaves that ``x`` reaches.

    ``players`` maps each vector index to its input column, so a one-hot encoded column is treated as one feature.
    ``means`` replace unknown features in the linear terms.
    """

    player_count: int
    players: np.ndarray
    means: np.ndarray
    intercept: float
    coefficients: np.ndarray
    leaves: tuple[Leaf, ...]

    def base_value(self) -> float:
        """Return the expected prediction when no features are known."""
        tree_base_value = sum(
            leaf.value * np.prod([split.share for split in leaf.path])
            for leaf in self.leaves
        )
        return float(self.intercept + self.coefficients @ self.means + tree_base_value)

    def contributions(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Shapley values for each row of ``vectors``, which sum to its prediction minus the base value."""
        values_by_slot = np.ascontiguousarray(vectors.T)
        shap_values = np.zeros((self.player_count, len(vectors)))
        for slot in np.flatnonzero(self.coefficients):
            shap_values[self.players[slot]] += self.coefficients[slot] * (
                values_by_slot[slot] - self.means[slot]
            )
        for leaf in self.leaves:
            path_features = sorted({self.players[split.slot] for split in leaf.path})
            cover_fractions = np.ones(len(path_features))
            off_path_mask = np.zeros(len(vectors), dtype=np.int32)
            for split in leaf.path:
                bit = path_features.index(self.players[split.slot])
                cover_fractions[bit] *= split.share
                off_path_mask |= (
                    (values_by_slot[split.slot] <= split.threshold) != split.goes_left
                ) * np.int32(1 << bit)
            for feature, shap_by_mask in zip(
                path_features,
                leaf.value * _compute_unit_leaf_shapley_values(cover_fractions),
            ):
                shap_values[feature] += shap_by_mask[off_path_mask]
        return shap_values.T


def _compute_unit_leaf_shapley_values(cover_fractions: np.ndarray) -> np.ndarray:
    """Return Shapley values for a leaf of value 1, indexed by path feature and bitmask of features failing a split."""
    num_features = len(cover_fractions)
    follows_path = 1 - (
        np.arange(1 << num_features) >> np.arange(num_features)[:, None] & 1
    )
    points, weights = np.polynomial.legendre.leggauss(num_features // 2 + 1)
    inclusion_probs = ((points + 1) / 2)[:, None, None]
    factors = (
        inclusion_probs * follows_path
        + (1 - inclusion_probs) * cover_fractions[:, None]
    )
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return (follows_path - cover_fractions[:, None]) * np.tensordot(
        weights / 2, leave_one_out_products, axes=1
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
