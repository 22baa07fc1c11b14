"""Baseline T-, X- and R-learners that use segment means as base models, so results can be verified by hand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from tracklift.columns import CAMPAIGN_LABELS, LabelColumns
from tracklift.functions.arms import (
    propensity_weighted_effect,
    has_treatment_and_outcome,
    residual_effect,
)
from tracklift.functions.numeric import clip_negative
from tracklift.sources.scratch import materialize


def compute_segment_mean_lifts(
    campaigns_df: DataFrame,
    outcome_segment: str = "genre",
    effect_segment: str = "artist_tier",
    labels: LabelColumns = CAMPAIGN_LABELS,
) -> DataFrame:
    """Return ``t_lift``, ``x_lift`` and ``r_lift`` for each valid campaign, or no rows if either arm is empty.

    Outcomes and propensity are averaged by ``outcome_segment``, and effects by ``effect_segment``. Nulls form their own
    segment, and a segment with no rows in an arm falls back to that arm's global mean. The segment tables are
    materialized before the joins, so Spark decides whether to broadcast them based on their actual size.
    """
    treatment = col(labels.treatment)
    outcome = col(labels.outcome).cast("double")
    valid_df = campaigns_df.filter(has_treatment_and_outcome(labels)).withColumns(
        {
            "_outcome_segment": struct(outcome_segment),
            "_effect_segment": struct(effect_segment),
        }
    )

    outcomes_df = _compute_arm_means(
        valid_df,
        "_outcome_segment",
        treatment,
        outcome,
        "m",
        m=avg(outcome),
        g=avg(treatment),
    )
    outcomes_df = outcomes_df.dropna(subset=["m0", "m1"]).withColumns(
        {"m0": clip_negative("m0"), "m1": clip_negative("m1")}
    )
    joined_df = valid_df.join(outcomes_df, "_outcome_segment")

    imputed_effect = when(treatment == 1, outcome - col("m0")).otherwise(
        col("m1") - outcome
    )
    effect, weight = residual_effect(labels, "m", "g")
    weighted_effect = F.sum(effect * weight) / F.sum(weight)
    effects_df = _compute_arm_means(
        joined_df,
        "_effect_segment",
        treatment,
        imputed_effect,
        "tau",
        r_lift=weighted_effect,
    )
    return joined_df.join(effects_df, "_effect_segment").select(
        "track_id",
        (col("m1") - col("m0")).alias("t_lift"),
        propensity_weighted_effect("g", "tau1", "tau0").alias("x_lift"),
        "r_lift",
    )


def _compute_arm_means(
    df: DataFrame,
    segment_col: str,
    treatment: Column,
    value: Column,
    prefix: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each segment's mean ``value`` per arm as ``<prefix>0`` and ``<prefix>1``, plus ``extra_aggs``."""
    values_by_arm = {arm: when(treatment == arm, value) for arm in (0, 1)}
    totals_df = materialize(
        df.groupBy(segment_col).agg(
            *(
                F.sum(values).alias(f"sum_{arm}")
                for arm, values in values_by_arm.items()
            ),
            *(
                count(values).alias(f"count_{arm}")
                for arm, values in values_by_arm.items()
            ),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
    )
    global_means = totals_df.selectExpr(
        *(f"try_divide(sum(sum_{arm}), sum(count_{arm}))" for arm in values_by_arm)
    ).first()
    mean_exprs = [
        coalesce(
            try_divide(f"sum_{arm}", f"count_{arm}"), lit(global_means[arm])
        ).alias(f"{prefix}{arm}")
        for arm in values_by_arm
    ]
    return totals_df.select(segment_col, *mean_exprs, *extra_aggs)
