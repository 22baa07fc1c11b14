"""Build promotion queues and estimate their business impact."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tracklift.columns import CAMPAIGN_LABELS
from tracklift.functions.engagement import budget, per_dollar
from tracklift.functions.numeric import nan_to_null, coalesce_zero, total
from tracklift.operators.approaches import APPROACH_SCORES, fill_missing_approaches
from tracklift.operators.curves import downsample_curve
from tracklift.operators.ordering import (
    score_desc_order,
    with_running_totals,
    get_top_n,
)

QUEUE_LENGTH = 500

# Business assumption: expected saves per incremental stream.
SAVES_PER_STREAM = 0.08


def validate_queue_length(length: int) -> None:
    if length < 1:
        raise ValueError(f"A queue needs at least one slot, not {length}")


def build_promotion_queue(
    scored_df: DataFrame, length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top tracks with a ``promotion_rank``, by ``ranking_score`` if the column exists, else by lift."""
    validate_queue_length(length)
    score_col = (
        "ranking_score"
        if "ranking_score" in scored_df.columns
        else "predicted_lift_score"
    )
    return get_top_n(scored_df, score_col, length, "promotion_rank")


def queue_change(
    previous_rank_col: str, rank_col: str, length: int = QUEUE_LENGTH
) -> Column:
    """Label a track's queue status ``entered``, ``left``, ``stayed`` or ``outside``. A null rank means not queued."""
    was_in, is_in = (col(name) <= length for name in (previous_rank_col, rank_col))
    change = (
        when(was_in & is_in, "stayed")
        .when(is_in, "entered")
        .when(was_in, "left")
        .otherwise("outside")
    )
    return change.alias("queue_change")


def compute_business_impact(
    scored_df: DataFrame,
    score_col: str = "predicted_lift_score",
    length: int = QUEUE_LENGTH,
    truth: str = CAMPAIGN_LABELS.truth,
    saves_per_stream: float = SAVES_PER_STREAM,
) -> DataFrame:
    """Return one row with the top tracks' incremental streams and saves, total budget and streams per dollar."""
    metrics = _impact_columns(
        count("*"),
        total(nan_to_null(truth)),
        total(budget(scored_df.columns)),
        saves_per_stream,
    )
    return scored_df.orderBy(*score_desc_order(score_col)).limit(length).agg(*metrics)


def compute_impact_by_queue_length(
    scored_df: DataFrame,
    score_col: str = "predicted_lift_score",
    truth: str = CAMPAIGN_LABELS.truth,
    saves_per_stream: float = SAVES_PER_STREAM,
) -> DataFrame:
    """Return the ``compute_business_impact`` metrics for up to 1,000 queue lengths.

    Lengths are evenly spaced up to the row count of ``scored_df``, which must be materialized.
    """
    terms_df = scored_df.withColumns(
        {"gain": coalesce_zero(nan_to_null(truth)), "cost": budget(scored_df.columns)}
    )
    points_df = downsample_curve(
        with_running_totals(terms_df, score_col, ["gain", "cost"]),
        ["running_gain", "running_cost"],
    )
    return points_df.select(
        _impact_columns(
            col("k"), col("running_gain"), col("running_cost"), saves_per_stream
        )
    )


def compare_queues(
    scores_df: DataFrame, approaches: Sequence[str], length: int = QUEUE_LENGTH
) -> DataFrame:
    """Compare each approach's queue by its overlap with the first approach's queue and its incremental streams."""
    queues = [
        scores_df.orderBy(*score_desc_order(APPROACH_SCORES[name]))
        .limit(length)
        .select(lit(name).alias("approach"), "track_id", "t", CAMPAIGN_LABELS.truth)
        for name in approaches
    ]
    metrics_df = (
        reduce(DataFrame.unionByName, queues)
        .withColumn(
            "shared",
            bool_or(col("approach") == approaches[0]).over(
                Window.partitionBy("track_id")
            ),
        )
        .groupBy("approach")
        .agg(
            count("*").alias("slots"),
            count_if("shared").alias("shared_tracks"),
            count_if(col("t") == 1).alias("already_promoted"),
            F.sum(nan_to_null(CAMPAIGN_LABELS.truth)).alias("incremental_streams"),
        )
    )
    return fill_missing_approaches(metrics_df, approaches)


def _impact_columns(
    slots: Column, streams: Column, total_budget: Column, saves_per_stream: float
) -> list[Column]:
    return [
        slots.alias("slots"),
        streams.alias("incremental_streams"),
        (saves_per_stream * streams).alias("incremental_saves"),
        total_budget.alias("total_budget_usd"),
        per_dollar(streams, total_budget).alias("promotion_efficiency"),
    ]
