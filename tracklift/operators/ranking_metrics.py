"""Ranking quality metrics: nDCG, average precision, and precision and recall at k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2, try_divide, when

from tracklift.functions.numeric import coalesce_zero, total
from tracklift.operators.ordering import with_running_totals, get_top_n

# Default k for nDCG@k and precision@k.
DEFAULT_RANK_CUTOFF = 10

# Per-track terms that are summed to compute the ranking metrics.
QUALITY_TERMS = ("relevance", "gain", "ideal_gain", "precision_at_hit", "early_hit")


def compute_ranking_metrics(
    labelled_df: DataFrame,
    score_col: str,
    by: Sequence[str] = (),
    depth: int = DEFAULT_RANK_CUTOFF,
) -> DataFrame:
    """Compute the track count, relevant count and ``ranking_metric_aggs`` per group from a 0/1 ``relevance``."""
    ranked_df = with_quality_terms(
        with_running_totals(labelled_df, score_col, ["relevance"], by), depth
    )
    count_aggs = [
        count("*").alias("track_count"),
        total("relevance").alias("relevant_count"),
    ]
    return ranked_df.groupBy(*by).agg(*count_aggs, *ranking_metric_aggs(depth))


def with_quality_terms(
    ranked_df: DataFrame, depth: int = DEFAULT_RANK_CUTOFF
) -> DataFrame:
    """Add the per-track ranking metric terms. The input must have running totals of ``relevance``."""
    k, relevance = col("k"), col("relevance")
    discount = log2(k + 1)
    return ranked_df.withColumns(
        {
            "gain": when(k <= depth, relevance / discount),
            "ideal_gain": when(
                (k <= depth) & (k <= col("total_relevance")), 1 / discount
            ),
            "precision_at_hit": relevance * col("running_relevance") / k,
            "early_hit": when(k <= depth, relevance),
        }
    )


def ranking_metric_aggs(depth: int = DEFAULT_RANK_CUTOFF) -> list[Column]:
    """Return expressions that aggregate ``QUALITY_TERMS`` into nDCG, average precision and precision.

    Precision divides by ``depth`` even if the list is shorter. All three are 0 when there are no relevant tracks.
    """
    return [
        coalesce_zero(try_divide(F.sum("gain"), F.sum("ideal_gain"))).alias(
            f"ndcg_at_{depth}"
        ),
        coalesce_zero(try_divide(F.sum("precision_at_hit"), F.sum("relevance"))).alias(
            "average_precision"
        ),
        (total("early_hit") / depth).alias(f"precision_at_{depth}"),
    ]


def compute_precision_at_hits(labelled_df: DataFrame, score_col: str) -> DataFrame:
    """Compute precision and recall at the rank ``k`` of each relevant track."""
    hits = col("running_relevance")
    return (
        with_running_totals(labelled_df, score_col, ["relevance"])
        .filter("relevance = 1")
        .select(
            "k",
            "track_id",
            hits.alias("hits"),
            (hits / col("k")).alias("precision_at_k"),
            (hits / col("total_relevance")).alias("recall_at_k"),
        )
    )


def compute_graded_ndcg(
    df: DataFrame, score_col: str, grade_col: str, depth: int = DEFAULT_RANK_CUTOFF
) -> DataFrame:
    """Return one row with ``dcg``, ``ideal_dcg`` and ``ndcg`` for graded relevance, with gain ``2^grade - 1``."""

    def compute_dcg(order_col: str) -> DataFrame:
        discounted_gain = (F.pow(2, col(grade_col)) - 1) / log2(col("_position") + 1)
        return get_top_n(df, order_col, depth, "_position").agg(
            total(discounted_gain).alias("dcg")
        )

    ideal_dcg = col("ideal_dcg")
    return (
        compute_dcg(score_col)
        .withColumn("ideal_dcg", compute_dcg(grade_col).scalar())
        .withColumn("ndcg", when(ideal_dcg > 0, col("dcg") / ideal_dcg).otherwise(0.0))
    )
