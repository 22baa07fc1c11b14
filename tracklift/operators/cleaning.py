"""Data cleaning for campaign tool records and lift model outputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, try_divide, when

from tracklift.functions.basics import ColumnOrName, as_column
from tracklift.functions.numeric import clip, nan_to_null, clip_negative

# Default attribute values for campaigns that did not promote their track.
UNPROMOTED_DEFAULTS = {
    "promotion_type": "none",
    "promotion_duration_days": 0,
    "promotion_budget_usd": 0.0,
}

# Target fraction of tracks to promote, and the clipping bounds for calibrated propensity scores.
TARGET_PROMOTION_RATE = 0.25
CALIBRATED_RANGE = (0.02, 0.98)


def reset_unpromoted_attributes(campaigns_df: DataFrame) -> DataFrame:
    """Reset promotion type, duration and budget where ``t`` is not 1, and flag changed rows in ``was_cleared``."""
    is_promoted = col("t").eqNullSafe(1)
    matches_defaults = lit(True)
    reset_exprs = {}
    for name, default in UNPROMOTED_DEFAULTS.items():
        matches_defaults &= col(name).eqNullSafe(default)
        reset_exprs[name] = when(is_promoted, col(name)).otherwise(default)
    return campaigns_df.withColumns(
        {**reset_exprs, "was_cleared": ~(is_promoted | matches_defaults)}
    )


def with_calibrated_propensity(
    df: DataFrame,
    propensity: ColumnOrName = "propensity_score",
    target_rate: float = TARGET_PROMOTION_RATE,
) -> DataFrame:
    """Add ``calibrated_propensity``: ``propensity`` rescaled to mean ``target_rate``, clipped to ``CALIBRATED_RANGE``.

    Values outside [0, 1] produce null. For logits, pass ``sigmoid(logit)``.
    """
    valid_propensity = when(as_column(propensity).between(0, 1), as_column(propensity))
    mean_propensity = df.agg(avg(valid_propensity)).scalar()
    rescaled_df = df.withColumn(
        "calibrated_propensity",
        try_divide(valid_propensity * target_rate, mean_propensity),
    )
    return rescaled_df.withColumn(
        "calibrated_propensity", clip("calibrated_propensity", *CALIBRATED_RANGE)
    )


def with_counterfactuals(df: DataFrame, control_outcome: str, effect: str) -> DataFrame:
    """Derive ``mu_0``, ``mu_1`` and ``tau`` from raw model outputs, clipped so that both outcomes are non-negative."""
    baseline = clip_negative(nan_to_null(control_outcome))
    effect = nan_to_null(effect)
    clipped_effect = when(effect >= -baseline, effect).when(
        effect < -baseline, 0.0 - baseline
    )
    return df.withColumns({"mu_0": baseline, "tau": clipped_effect}).withColumn(
        "mu_1", col("mu_0") + col("tau")
    )
