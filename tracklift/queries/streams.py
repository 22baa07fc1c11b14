"""Streaming aggregations that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.sources.scratch import new_run_folder
from tracklift.sources.tables import get_table_path
from tracklift.streaming.campaigns import PromotionMonitor
from tracklift.streaming.events import DailyEngagementStream, MonthlyHistoryStream
from tracklift.streaming.history import HistoryFeatureStream


def stream_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into monthly engagement history.

    Events are deduplicated and counted in their event-time month, however late they arrive. Events missing a track, a
    timestamp or a known type are quarantined.
    """
    job = MonthlyHistoryStream(spark, new_run_folder(spark, "monthly-stream"))
    job.start(get_table_path(data_dir, "listening_events")).awaitTermination()
    return job.read()


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into daily engagement per genre, counting late events separately.

    Events that arrive more than a day late are counted in ``late_events``, so finalized daily metrics do not change.
    """
    job = DailyEngagementStream(spark, new_run_folder(spark, "daily-stream"))
    job.start(
        get_table_path(data_dir, "listening_events"), get_table_path(data_dir, "tracks")
    ).awaitTermination()
    return job.read()


def stream_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each track's history features from the stream of monthly rows.

    Results match the batch ETL regardless of arrival order. Only tracks with new rows are rewritten.
    """
    job = HistoryFeatureStream(spark, new_run_folder(spark, "history-stream"))
    job.start(get_table_path(data_dir, "engagement_history")).awaitTermination()
    return job.read()


def stream_promotion_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed uplift and streams per dollar by promotion type from the stream of campaign results.

    Gives an early indication of which placements are cost-effective. Each type is compared with the whole control arm,
    without correcting for selection bias.
    """
    job = PromotionMonitor(spark, new_run_folder(spark, "campaign-stream"))
    job.start(get_table_path(data_dir, "campaigns")).awaitTermination()
    return job.read()
