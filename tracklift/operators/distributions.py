"""Summary statistics, histograms and density grids. Output size does not grow with the input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
)

from tracklift.functions.basics import constant, make_struct
from tracklift.functions.numeric import finite_or_default, nan_to_null
from tracklift.operators.quantiles import compute_exact_quantiles

HISTOGRAM_BINS = 50


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each column, ignoring null and NaN."""
    quartiles = compute_exact_quantiles(df, columns, [0.25, 0.5, 0.75])

    def build_stats_struct(column: str) -> Column:
        values = nan_to_null(column)
        return make_struct(
            value_count=count(values),
            mean_value=avg(values),
            std_value=stddev_samp(values),
            min_value=F.min(values),
            **dict(zip(("p25", "p50", "p75"), map(constant, quartiles[column]))),
            max_value=F.max(values),
        ).alias(column)

    stats_df = df.agg(*map(build_stats_struct, columns))
    return stats_df.unpivot([], None, "column_name", "figures").select(
        "column_name", "figures.*"
    )


def compute_histogram(
    df: DataFrame, column: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count finite values in equal-width bins, keeping empty bins. The last bin includes the maximum."""
    values_df = df.select(finite_or_default(column).alias("value")).dropna()
    axis = _Axis.covering(*values_df.agg(F.min("value"), F.max("value")).first(), bins)
    empty_bins_df = df.sparkSession.range(1, axis.bins + 1, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    return (
        values_df.select(axis.bin_of("value").alias("bin"), lit(1).alias("tracks"))
        .union(empty_bins_df)
        .groupBy("bin")
        .agg(F.sum("tracks").alias("track_count"))
        .select(
            "bin",
            axis.edge_after(col("bin") - 1).alias("lower_edge"),
            axis.edge_after(col("bin")).alias("upper_edge"),
            "track_count",
        )
    )


def compute_calibration_grid(
    df: DataFrame, score: str, truth: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a sparse 2D histogram of predicted vs. true lift, so a scatter plot can represent every track.

    Both axes use the same bins, so a perfect model's cells lie on the diagonal.
    """
    pairs_df = df.select(
        finite_or_default(truth).alias("actual"),
        finite_or_default(score).alias("predicted"),
    ).dropna()
    bounds = pairs_df.agg(
        F.min(least("actual", "predicted")), F.max(greatest("actual", "predicted"))
    ).first()
    axis = _Axis.covering(*bounds, bins)
    return pairs_df.groupBy(
        axis.bin_of("actual").alias("true_bin"),
        axis.bin_of("predicted").alias("predicted_bin"),
    ).agg(
        count("*").alias("track_count"),
        avg("actual").alias("mean_true"),
        avg("predicted").alias("mean_predicted"),
    )


@dataclass(frozen=True)
class _Axis:
    """Equal-width bins, numbered from 1, covering the range from ``low`` to ``low + span``."""

    low: float
    span: float
    bins: int

    @classmethod
    def covering(
        cls, minimum: float | None, maximum: float | None, bins: int
    ) -> "_Axis":
        """Build an axis for the range. Empty input gets no bins; a single value is centered on an axis of length 1."""
        if minimum is None:
            return cls(0.0, 0.0, 0)
        if minimum == maximum:
            minimum, maximum = minimum - 0.5, maximum + 0.5
        return cls(minimum, maximum - minimum, bins)

    def bin_of(self, column: str) -> Column:
        position = try_divide(self.bins * (col(column) - self.low), lit(self.span))
        return least(floor(position) + 1, lit(self.bins)).cast("int")

    def edge_after(self, bin_number: Column) -> Column:
        return self.low + bin_number * self.span / self.bins
