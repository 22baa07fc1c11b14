"""Deterministic, exact-size train/test splits that depend only on the keys and a seed."""

import math
import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from tracklift.functions.basics import constant
from tracklift.operators.quantiles import compute_order_statistics

# Fraction of rows held out for testing the lift models and the rankers.
LIFT_TEST_FRACTION = 0.2
RANKING_TEST_FRACTION = 0.25

_MAX_SPLIT_ATTEMPTS = 4


def with_test_flag(
    df: DataFrame,
    test_share: float,
    treatment: str | None = None,
    key_col: str = "track_id",
    seed: int = 42,
) -> DataFrame:
    """Add a boolean ``is_test`` column; see ``is_held_out``."""
    return df.withColumn(
        "is_test", is_held_out(df, test_share, treatment, key_col, seed)
    )


def is_held_out(
    df: DataFrame,
    test_share: float,
    treatment: str | None = None,
    key_col: str = "track_id",
    seed: int = 42,
) -> Column:
    """Return a predicate matching exactly ``ceil(test_share * n)`` rows, per 0/1 arm if ``treatment`` is given.

    The rows with the lowest hashes of ``key_col``, which must be unique, are held out. Only the hash threshold is
    computed, so the rows are neither sorted nor shuffled. Rows in neither arm are never held out.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    strata = (
        {f"arm_{arm}": col(treatment) == arm for arm in (0, 1)}
        if treatment
        else {"everyone": lit(True)}
    )
    for attempt in range(_MAX_SPLIT_ATTEMPTS):
        # Keep 53 bits so the hash fits a double exactly. On a hash collision at a threshold, retry with a new salt.
        key_hash = shiftrightunsigned(
            xxhash64(lit(seed).cast("long"), lit(attempt), key_col), 11
        ).cast("double")
        hashes_df = df.select(
            *(
                when(in_stratum, key_hash).alias(name)
                for name, in_stratum in strata.items()
            )
        )
        if thresholds := _find_holdout_thresholds(hashes_df, Fraction(str(test_share))):
            predicates = (
                in_stratum & (key_hash <= constant(thresholds[name]))
                for name, in_stratum in strata.items()
            )
            return reduce(operator.or_, predicates).eqNullSafe(True)
    raise ValueError(f"Cannot split exactly, because {key_col} is not unique")


def _find_holdout_thresholds(
    hashes_df: DataFrame, test_share: Fraction
) -> dict[str, float | None] | None:
    """Return the largest hash in the lowest ``test_share`` of each column, or None if any ties with the next hash."""

    def get_boundary_ranks(count: int) -> range:
        holdout_count = math.ceil(test_share * count)
        return range(holdout_count - 1, min(holdout_count + 1, count))

    thresholds = {}
    for name, order_stats in compute_order_statistics(
        hashes_df, hashes_df.columns, get_boundary_ranks
    ).items():
        if len(set(order_stats.at.values())) < len(order_stats.at):
            return None
        thresholds[name] = min(order_stats.at.values(), default=None)
    return thresholds
