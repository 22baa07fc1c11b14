"""Model-free comparisons of the treatment (promoted) and control (unpromoted) arms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    isnull,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tracklift.columns import CAMPAIGN_LABELS, LabelColumns
from tracklift.functions.arms import (
    MIN_ARM_ROWS,
    arm_comparison_aggregates,
    has_treatment_and_outcome,
)
from tracklift.functions.basics import constant, make_struct
from tracklift.functions.numeric import nan_to_null, has_variation


def summarize_arms(df: DataFrame, labels: LabelColumns = CAMPAIGN_LABELS) -> DataFrame:
    """Return one row with arm counts and means, the unusable row count, and whether there is enough data to train."""
    masked_df = df.withColumn(
        labels.treatment, when(has_treatment_and_outcome(labels), col(labels.treatment))
    )
    unusable_count = count_if(isnull(labels.treatment)).alias("unusable_count")
    return masked_df.agg(*arm_comparison_aggregates(labels), unusable_count).select(
        "treated_count",
        "control_count",
        "unusable_count",
        "promotion_rate",
        "treated_mean",
        "control_mean",
        "observed_uplift",
        (least("treated_count", "control_count") >= MIN_ARM_ROWS).alias("can_train"),
    )


def compute_uplift_by_segment(
    scored_df: DataFrame, by: Sequence[str], labels: LabelColumns = CAMPAIGN_LABELS
) -> DataFrame:
    """Compute each segment's observed uplift, mean predicted lift and, if available, mean true lift."""
    true_lift = (
        nan_to_null(labels.truth)
        if labels.truth in scored_df.columns
        else constant(None)
    )
    return (
        scored_df.filter(has_treatment_and_outcome(labels))
        .groupBy(*by)
        .agg(
            *arm_comparison_aggregates(labels),
            avg(nan_to_null("predicted_lift_score")).alias("mean_predicted_lift"),
            avg(true_lift).alias("mean_true_lift"),
        )
        .drop("treated_mean", "control_mean")
    )


def compute_uplift_by_propensity_band(
    df: DataFrame,
    propensity_col: str = "propensity_score",
    num_bands: int = 10,
    labels: LabelColumns = CAMPAIGN_LABELS,
) -> DataFrame:
    """Compute observed uplift stratified by propensity score band.

    ``adjusted_uplift`` is the size-weighted mean over bands that contain both arms. This removes much of the
    selection bias from promoting tracks that would have performed well anyway.
    """
    propensity = col(propensity_col)
    treated_count = col("treated_count")
    control_count = col("control_count")
    weight = when(
        (treated_count > 0) & (control_count > 0), treated_count + control_count
    )
    global_window = Window.partitionBy()
    adjusted_uplift = F.sum(weight * col("observed_uplift")).over(
        global_window
    ) / F.sum(weight).over(global_window)
    return (
        df.filter(has_treatment_and_outcome(labels) & propensity.between(0, 1))
        .groupBy(
            least(floor(num_bands * propensity), lit(num_bands - 1))
            .cast("int")
            .alias("band")
        )
        .agg(
            *arm_comparison_aggregates(labels), avg(propensity).alias("mean_propensity")
        )
        .select(
            "band",
            treated_count,
            control_count,
            "mean_propensity",
            "observed_uplift",
            adjusted_uplift.alias("adjusted_uplift"),
        )
    )


def compute_feature_balance(
    df: DataFrame, features: Sequence[str], treatment_col: str = "t"
) -> DataFrame:
    """Compute each feature's standardized mean difference, using the population stddev of both arms combined."""
    is_treated = col(treatment_col) == 1
    is_control = col(treatment_col) == 0

    def build_balance_stats(feature: str) -> Column:
        values = nan_to_null(feature)
        treated = when(is_treated, values)
        control = when(is_control, values)
        stddev = when(has_variation(values), stddev_pop(values)).otherwise(1.0)
        return make_struct(
            treated_count=count(treated),
            control_count=count(control),
            treated_mean=avg(treated),
            control_mean=avg(control),
            standardized_gap=try_divide(avg(treated) - avg(control), stddev),
        ).alias(feature)

    balance_df = df.filter(is_treated | is_control).agg(
        *map(build_balance_stats, features)
    )
    return balance_df.unpivot([], None, "feature", "figures").select(
        "feature", "figures.*"
    )
