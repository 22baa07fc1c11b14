"""Column expressions for a campaign's treatment (promoted) and control (unpromoted) arms."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count_if, isnan, isnotnull, when

from tracklift.columns import CAMPAIGN_LABELS, LabelColumns
from tracklift.functions.basics import ColumnOrName, as_column
from tracklift.functions.numeric import clip, coalesce_zero

# Minimum rows per arm required to train a lift model.
MIN_ARM_ROWS = 10

# R-learner clipping bounds for the propensity and the per-row effect, to guard against propensities near 0 or 1.
RESIDUAL_PROPENSITY_RANGE = (0.05, 0.95)
RESIDUAL_EFFECT_LIMIT = 500.0


def has_treatment_and_outcome(labels: LabelColumns = CAMPAIGN_LABELS) -> Column:
    """Return true for rows with a 0/1 treatment and an outcome that is neither null nor NaN."""
    return (
        col(labels.treatment).isin(0, 1)
        & isnotnull(labels.outcome)
        & ~isnan(labels.outcome)
    )


def arm_comparison_aggregates(labels: LabelColumns = CAMPAIGN_LABELS) -> list[Column]:
    """Build aggregates for valid rows: arm counts, promotion rate, arm means, and uplift (0 if an arm is empty)."""
    arm = col(labels.treatment)
    outcome = col(labels.outcome)
    treated_mean = avg(when(arm == 1, outcome))
    control_mean = avg(when(arm == 0, outcome))
    return [
        count_if(arm == 1).alias("treated_count"),
        count_if(arm == 0).alias("control_count"),
        avg(arm).alias("promotion_rate"),
        treated_mean.alias("treated_mean"),
        control_mean.alias("control_mean"),
        coalesce_zero(treated_mean - control_mean).alias("observed_uplift"),
    ]


def propensity_weighted_effect(
    propensity: ColumnOrName, treated_effect: ColumnOrName, control_effect: ColumnOrName
) -> Column:
    """Return the X-learner estimate, weighting each arm's effect by the probability of assignment to that arm."""
    propensity = as_column(propensity)
    return propensity * as_column(treated_effect) + (1 - propensity) * as_column(
        control_effect
    )


def residual_effect(
    labels: LabelColumns, expected_outcome: ColumnOrName, propensity: ColumnOrName
) -> tuple[Column, Column]:
    """Return the R-learner's clipped pseudo-outcome (outcome residual / treatment residual) and sample weight."""
    treatment_residual = col(labels.treatment) - clip(
        propensity, *RESIDUAL_PROPENSITY_RANGE
    )
    effect = (col(labels.outcome) - as_column(expected_outcome)) / treatment_residual
    return (
        clip(effect, -RESIDUAL_EFFECT_LIMIT, RESIDUAL_EFFECT_LIMIT),
        treatment_residual * treatment_residual,
    )
