"""Binary relevance labels for tracks whose treatment effect is in the top quartile."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tracklift.columns import CAMPAIGN_LABELS
from tracklift.functions.basics import constant
from tracklift.functions.numeric import nan_to_null
from tracklift.operators.quantiles import (
    compute_approximate_quantiles,
    compute_exact_quantiles,
)
from tracklift.sources.tables import get_available_columns

RELEVANCE_THRESHOLD_PERCENTILE = 75


def with_relevance(
    df: DataFrame, *, truth: str = CAMPAIGN_LABELS.truth, approximate: bool = False
) -> DataFrame:
    """Add ``target``, its 75th percentile as ``threshold``, and ``relevance`` (1 if ``target > threshold``, else 0).

    The target is the true effect, falling back to ``predicted_lift_score`` if the value or the column is missing.
    An ``approximate`` threshold takes one pass over ``df``; an exact threshold takes at least two.
    """
    source_cols = get_available_columns(df, [truth, "predicted_lift_score"])
    if not source_cols:
        raise ValueError(f"Relevance needs the column {truth} or predicted_lift_score")
    target_df = df.withColumn("target", coalesce(*map(nan_to_null, source_cols)))
    if approximate:
        threshold = (
            compute_approximate_quantiles(
                target_df, ["target"], [RELEVANCE_THRESHOLD_PERCENTILE]
            )
            .first()
            .estimate
        )
    else:
        (threshold,) = compute_exact_quantiles(
            target_df, ["target"], [RELEVANCE_THRESHOLD_PERCENTILE / 100]
        )["target"]
    relevance = when(col("target") > constant(threshold), 1).otherwise(0)
    return target_df.withColumns(
        {"threshold": constant(threshold), "relevance": relevance}
    )
