"""Aggregations over monthly engagement history and raw listening events."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.operators import events, history
from tracklift.plans.history_upkeep import MergedHistory
from tracklift.sources.scratch import new_run_folder
from tracklift.sources.tables import read_table, read_tables


def campaign_history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog track's lookback totals for a new campaign.

    Repeated months are not deduplicated, since they may hold supplemental data. Tracks without history are excluded.
    """
    return history.compute_lookback_totals(
        *read_tables(spark, data_dir, "tracks", "engagement_history")
    )


def monthly_engagement_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement index per track and month.

    The index summarizes engagement in a single metric, weighting a save as 5 streams, a like as 2 and a share as 8.
    """
    monthly_df = history.compute_monthly_engagement(
        read_table(spark, data_dir, "engagement_history")
    )
    return monthly_df.select(
        "track_id", "month", "streams", "saves", "likes", "shares", "engagement_index"
    )


def monthly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time history features for each month, over trailing three- and six-month windows.

    Each row uses only data up to its own month. Training on a past campaign with current features would leak its
    outcome.
    """
    return history.compute_trailing_features(
        read_table(spark, data_dir, "engagement_history")
    )


def history_merge_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw events into the stored monthly history and return the result.

    Events are deduplicated and grouped by event-time month, so late arrivals update past months. ``merge_action``
    distinguishes inserted, updated and unchanged rows.
    """
    history_df, events_df = read_tables(
        spark, data_dir, "engagement_history", "listening_events"
    )
    store = MergedHistory(spark, new_run_folder(spark, "history"))
    store.start_from(history_df)
    store.merge(events_df)
    return store.read()


def event_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement index and save, share and skip rates from raw events, by genre and treatment arm.

    Provides an independent cross-check of the campaign tool's metrics. Catalog tracks without an arm are labelled
    ``unassigned``.
    """
    return events.compute_rates_by_genre_and_arm(
        *read_tables(spark, data_dir, "listening_events", "tracks", "campaigns")
    )


def approx_monthly_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct listener count per track and month.

    Measures audience size, which stream counts alone do not. The sketch has a fixed size even for viral tracks, and
    duplicate events do not affect the estimate.
    """
    return events.estimate_monthly_listeners(
        read_table(spark, data_dir, "listening_events")
    )
