"""Fit column statistics and apply them for normalization and imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, stddev_pop, stddev_samp, struct

from tracklift.execution import run_concurrently
from tracklift.functions.basics import constant, alias_columns
from tracklift.functions.numeric import nan_to_null, coalesce_zero
from tracklift.operators.quantiles import compute_exact_quantiles
from tracklift.sources import files
from tracklift.sources.tables import get_available_columns, create_small_dataframe

# Track features that get a ``<column>_normalized`` column, and campaign columns that are imputed with the median.
NORMALIZED_COLUMNS = (
    "artist_popularity_score",
    "release_age_days",
    "num_followers",
    "playlist_appearances",
    "hist_streams_sum_6m",
    "hist_streams_mean_6m",
)
IMPUTED_COLUMNS = (
    "promotion_budget_usd",
    "promotion_duration_days",
    "historical_streams",
)


@dataclass(frozen=True)
class ScalingStats:
    """Mean, standard deviation and range of a column.

    ``std`` falls back to 1 when zero or undefined. The other fields are None if the column has no values.
    """

    mean: float | None
    std: float
    minimum: float | None
    maximum: float | None

    def standardized(self, column: str) -> Column:
        """Return the z-score of ``column``. Missing values are treated as the mean and map to 0."""
        return coalesce_zero((nan_to_null(column) - constant(self.mean)) / self.std)


def fit_scales(
    df: DataFrame, columns: Sequence[str], *, population: bool = False
) -> dict[str, ScalingStats]:
    """Fit scaling statistics for ``columns`` in one pass, using the sample or ``population`` standard deviation."""
    if not columns:
        return {}
    stddev_fn = stddev_pop if population else stddev_samp
    stats_aggs = [
        struct(avg(name), stddev_fn(name), F.min(name), F.max(name)) for name in columns
    ]
    stats_row = (
        df.select(alias_columns({name: nan_to_null(name) for name in columns}))
        .agg(*stats_aggs)
        .first()
    )
    # Detect constant columns by min == max, since their computed mean and stddev may have floating-point error.
    return {
        name: (
            ScalingStats(low, 1.0, low, high)
            if low == high
            else ScalingStats(mean, std or 1.0, low, high)
        )
        for name, (mean, std, low, high) in zip(columns, stats_row)
    }


def fit_medians(
    df: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS
) -> dict[str, float | None]:
    return {
        column: median
        for column, (median,) in compute_exact_quantiles(df, columns, [0.5]).items()
    }


def with_normalized(df: DataFrame, scales: Mapping[str, ScalingStats]) -> DataFrame:
    """Add ``<column>_normalized`` for each column of ``df`` that has an entry in ``scales``."""
    scaled_cols = get_available_columns(df, list(scales))
    return df.withColumns(
        {f"{name}_normalized": scales[name].standardized(name) for name in scaled_cols}
    )


def impute(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Impute null and NaN in the columns listed in ``medians``, and count them per row in ``missing_count``."""
    values = {
        name: nan_to_null(name) for name in get_available_columns(df, list(medians))
    }
    imputed = {
        name: coalesce(value, constant(medians[name])) for name, value in values.items()
    }
    missing_count = sum(
        (value.isNull().cast("int") for value in values.values()), lit(0)
    )
    return df.withColumns({**imputed, "missing_count": missing_count})


@dataclass(frozen=True)
class FeatureStatistics:
    """Fitted statistics that let later runs apply identical normalization and imputation to new data."""

    scales: dict[str, ScalingStats]
    medians: dict[str, float | None]

    @classmethod
    def fit(
        cls, track_features_df: DataFrame, campaigns_df: DataFrame
    ) -> "FeatureStatistics":
        scales, medians = run_concurrently(
            campaigns_df.sparkSession,
            lambda: fit_scales(track_features_df, NORMALIZED_COLUMNS),
            lambda: fit_medians(campaigns_df),
        )
        return cls(scales, medians)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStatistics":
        payload = files.read_json(spark, path)
        return cls(
            {
                column: ScalingStats(**scale)
                for column, scale in payload["scales"].items()
            },
            payload["medians"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the means, standard deviations and medians in long format, one statistic per row."""
        statistics = {
            "mean": {column: scale.mean for column, scale in self.scales.items()},
            "std": {column: scale.std for column, scale in self.scales.items()},
            "median": self.medians,
        }
        records = [
            {"column_name": column, "statistic": statistic, "stat_value": value}
            for statistic, values in statistics.items()
            for column, value in values.items()
        ]
        return create_small_dataframe(
            spark, records, "column_name STRING, statistic STRING, stat_value DOUBLE"
        )
