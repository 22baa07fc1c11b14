"""Evaluation metrics for predicted lift, against observed outcomes and, where known, the true effect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    max_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tracklift.columns import CAMPAIGN_LABELS, LabelColumns
from tracklift.functions.arms import has_treatment_and_outcome
from tracklift.functions.numeric import nan_to_null, integer_divide, has_variation
from tracklift.operators.curves import (
    curve_area_aggs,
    uplift_at_percent_agg,
    compute_uplift_curve,
)
from tracklift.operators.ordering import with_running_totals

# Per-track terms that are summed to compute each decile's calibration metrics.
CALIBRATION_TERMS = ("tracks", "predicted", "true", "absolute_error")


def effect_error_aggs(score: str, truth: str) -> list[Column]:
    """Return aggregates ``tau_mae``, ``tau_rmse`` and ``tau_r2`` over rows with a known true effect (null if none)."""
    actual = nan_to_null(truth)
    error = col(score) - actual
    mse = avg(error * error)
    r2 = when(has_variation(actual), 1 - try_divide(mse, var_pop(actual)))
    return [
        avg(F.abs(error)).alias("tau_mae"),
        sqrt(mse).alias("tau_rmse"),
        r2.otherwise((mse == 0).cast("double")).alias("tau_r2"),
    ]


def compute_scorecard(
    df: DataFrame,
    score: str,
    labels: LabelColumns = CAMPAIGN_LABELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute Qini, normalized AUUC, uplift in the top 10% and 20%, and mean lift for scored rows with valid labels.

    The metrics from ``effect_error_aggs`` are included if ``df`` has the ground-truth column.
    """
    curve_df = compute_uplift_curve(
        df.filter(has_treatment_and_outcome(labels)).dropna(subset=score),
        score,
        labels,
        by,
    )
    return curve_df.groupBy(*by).agg(
        count("*").alias("row_count"),
        *curve_area_aggs(),
        uplift_at_percent_agg(10).alias("uplift_at_10pct"),
        uplift_at_percent_agg(20).alias("uplift_at_20pct"),
        avg(score).alias("mean_predicted_lift"),
        *(effect_error_aggs(score, labels.truth) if labels.truth in df.columns else []),
    )


def compute_qini_by_segment(
    df: DataFrame, score: str, by: Sequence[str], labels: LabelColumns = CAMPAIGN_LABELS
) -> DataFrame:
    """Compute the track count, treated count, total uplift and Qini of each segment.

    Each segment is ranked independently. All rows must have a valid treatment and outcome.
    """
    return (
        compute_uplift_curve(df, score, labels, by)
        .groupBy(*by)
        .agg(
            count("*").alias("track_count"),
            F.max("treated_count").alias("treated_count"),
            max_by("cumulative_uplift", "k").alias("total_uplift"),
            *curve_area_aggs(),
        )
        .drop("auuc_normalized")
    )


def compute_calibration_deciles(
    df: DataFrame, score: str, truth: str = CAMPAIGN_LABELS.truth
) -> DataFrame:
    """Compute the mean predicted and mean true lift per score decile. Decile 1 holds the highest scores."""
    ranked_df = with_running_totals(df.dropna(subset=[score, truth]), score)
    return aggregate_calibration_terms(with_calibration_terms(ranked_df, score, truth))


def with_calibration_terms(df: DataFrame, score: str, truth: str) -> DataFrame:
    predicted, actual = col(score), col(truth)
    return df.withColumns(
        dict(
            zip(
                CALIBRATION_TERMS,
                (lit(1), predicted, actual, F.abs(predicted - actual)),
            )
        )
    )


def aggregate_calibration_terms(ranked_df: DataFrame) -> DataFrame:
    """Compute calibration deciles from rows or chart points that have ``k``, ``n`` and the calibration terms."""
    decile = integer_divide(10 * (col("k") - 1), col("n")) + 1
    mean_aggs = [
        (F.sum(name) / F.sum("tracks")).alias(f"mean_{name}")
        for name in CALIBRATION_TERMS[1:]
    ]
    return ranked_df.groupBy(decile.cast("int").alias("decile")).agg(
        F.sum("tracks").alias("track_count"), *mean_aggs
    )
