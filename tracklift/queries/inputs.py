"""Shared readers that load campaigns and join them with stored model scores."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.operators.approaches import join_lift_scores
from tracklift.sources.tables import read_tables


def read_campaigns_and_scores(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the campaigns, stored lift scores and stored ranking scores, in that order."""
    return read_tables(
        spark, data_dir, "campaigns", "prior_lift_scores", "prior_ranking_scores"
    )


def read_campaigns_with_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_lift_scores(
        *read_tables(spark, data_dir, "campaigns", "prior_lift_scores")
    )


def read_campaigns_with_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns, ranking_scores = read_tables(
        spark, data_dir, "campaigns", "prior_ranking_scores"
    )
    return campaigns.join(ranking_scores, "track_id")
