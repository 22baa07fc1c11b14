"""Candidate scoring with a lift model, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracklift.functions.basics import constant
from tracklift.models.learners import LiftModel
from tracklift.operators.cleaning import with_counterfactuals
from tracklift.operators.validation import mask_invalid_values
from tracklift.sources.tables import require_columns

# Maps score record columns to their names in candidate reports.
REPORT_COLUMN_NAMES = {
    "mu_1": "engagement_if_promoted",
    "mu_0": "engagement_if_not_promoted",
    "tau": "incremental_lift",
}


def score_records(model: LiftModel, df: DataFrame) -> DataFrame:
    """Score ``df``, replacing the model's features with ``mu_1``, ``mu_0``, ``tau`` and ``promotion_propensity``.

    Every row is scored. Missing and unseen values are treated as unknown, as are out-of-range values if the model was
    saved with ``mask_invalid``. Both outcomes are non-negative. Propensity is null if the learner does not model it.
    """
    require_columns(df, ["track_id", *model.encoder.columns], "the candidates")
    input_df = mask_invalid_values(df) if model.settings.mask_invalid else df
    scored_df = with_counterfactuals(model.transform(input_df), "mu_0", "ite")
    propensity = col("propensity") if "propensity" in model.parts else constant(None)
    passthrough_cols = [
        name for name in df.columns if name not in model.encoder.columns
    ]
    return scored_df.select(
        *passthrough_cols,
        *REPORT_COLUMN_NAMES,
        propensity.alias("promotion_propensity")
    )


def score_candidates(model: LiftModel, candidates_df: DataFrame) -> DataFrame:
    """Score candidates with ``score_records`` and rename the score columns for reporting."""
    return score_records(model, candidates_df).withColumnsRenamed(REPORT_COLUMN_NAMES)
