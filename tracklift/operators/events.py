"""Aggregations of raw listening events.

Events are always aggregated per track before any join, so a viral track is a single row and cannot skew the join.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    date_format,
    element_at,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    isnull,
    lit,
    months_between,
    row_number,
    to_date,
    trunc,
    try_divide,
    when,
)

from tracklift.execution import get_shuffle_partitions
from tracklift.functions.engagement import engagement_index
from tracklift.functions.numeric import nan_to_null, safe_divide, total
from tracklift.operators.hot_keys import is_hot

# Maps each count column to its event type. Event types must match exactly.
EVENT_TYPES = {
    "streams": "stream",
    "likes": "like",
    "saves": "save",
    "shares": "share",
    "skips": "skip",
}

# Event columns that every aggregation reads.
COUNTED_COLUMNS = ("event_id", "track_id", "event_type", "event_ts")

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

# The month whose month_index is 0.
FIRST_MONTH = "2026-01"

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low cardinalities use a sparse, near-exact representation.
LISTENER_SKETCH_BITS = 14


def has_known_type() -> Column:
    return col("event_type").isin(*EVENT_TYPES.values())


def rejection_reason() -> Column:
    """Return the reason an event cannot be counted for a track and period, or null if the event is valid."""
    return (
        when(isnull("track_id"), "missing_track")
        .when(isnull("event_ts"), "missing_time")
        .when(has_known_type(), None)
        .otherwise("unknown_type")
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events without a ``rejection_reason``, using predicates that can be pushed down to the Parquet scan."""
    return events.filter(
        isnotnull("track_id") & isnotnull("event_ts") & has_known_type()
    )


def count_monthly_events(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count already deduplicated ``events`` per track and calendar month, along with any ``extra_aggs``."""
    return _aggregate_by_track_and_month(events, *_event_type_count_aggs(), *extra_aggs)


def completion_aggs() -> list[Column]:
    """Return aggregates for the sum and count of stream completion values. Unlike a mean, both are additive."""
    completion = when(col("event_type") == "stream", nan_to_null("completion"))
    return [
        total(completion).alias("completion_sum"),
        count(completion).alias("completion_count"),
    ]


def to_engagement_history(
    counts_df: DataFrame, first_month: str = FIRST_MONTH
) -> DataFrame:
    """Convert the output of ``count_monthly_events`` with ``completion_aggs`` to the ``engagement_history`` schema."""
    month_index = months_between(to_date("month"), to_date(lit(first_month)))
    return counts_df.select(
        "track_id",
        "month",
        month_index.cast("long").alias("month_index"),
        *EVENT_TYPES,
        try_divide("completion_sum", "completion_count").alias("completion_rate"),
    )


def count_daily_events_by_genre(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count already deduplicated ``events`` per day and genre. Late-arriving events count only in ``late_events``."""
    is_late = col("received_ts") > col("event_ts") + LATE_ARRIVAL_THRESHOLD
    track_counts_df = (
        filter_valid_events(events)
        .groupBy("track_id", to_date("event_ts").alias("event_date"))
        .agg(*_event_type_count_aggs(~is_late), count_if(is_late).alias("late_events"))
    )
    return (
        track_counts_df.join(tracks.select("track_id", "genre"), "track_id")
        .groupBy("event_date", "genre")
        .agg(*(F.sum(name).alias(name) for name in (*EVENT_TYPES, "late_events")))
    )


def compute_rates_by_genre_and_arm(
    events: DataFrame, tracks: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Deduplicate redelivered events, then compute counts, engagement index and rates per genre and arm."""
    deduplicated_df = _deduplicate_known_events(events)
    # An explicit partition count stops AQE from coalescing the joins' small partitions into tasks with larger sorts.
    genres_df = tracks.select("track_id", "genre").repartition(
        get_shuffle_partitions(tracks.sparkSession), "track_id"
    )
    arm = (
        when(col("t") == 1, "treated")
        .when(col("t") == 0, "control")
        .otherwise("unassigned")
    )
    segments_df = (
        deduplicated_df.groupBy("track_id")
        .agg(*_event_type_count_aggs())
        .join(genres_df, "track_id")
        .join(campaigns.select("track_id", "t"), "track_id", "left")
        .groupBy("genre", arm.alias("arm"))
        .agg(
            count("*").alias("track_count"),
            *(F.sum(name).alias(name) for name in EVENT_TYPES),
        )
    )
    return segments_df.withColumns(
        {
            "engagement_index": engagement_index(),
            "save_rate": safe_divide("saves", "streams"),
            "share_rate": safe_divide("shares", "streams"),
            "skip_rate": safe_divide("skips", "streams"),
        }
    )


def estimate_monthly_listeners(events: DataFrame) -> DataFrame:
    """Estimate the distinct signed-in listeners who streamed each track per month, using mergeable HLL sketches."""
    sketch = hll_sketch_agg("listener_id", LISTENER_SKETCH_BITS)
    # Union the sketch with itself: an unmerged sketch's estimate depends on insertion order, a merged one's does not.
    listeners = hll_sketch_estimate(hll_union(sketch, sketch)).alias("listeners")
    return _aggregate_by_track_and_month(
        events.filter("event_type = 'stream' AND listener_id IS NOT NULL"), listeners
    )


def _deduplicate_known_events(events: DataFrame) -> DataFrame:
    """Deduplicate events of a known type and return their ``track_id`` and ``event_type``.

    Range partitioning by track and event ID keeps a typical track in one task, where partial aggregation reduces it to
    one row, while spreading a viral track over many tasks. The type is encoded as an integer to reduce shuffle size.
    """
    event_types = lit(list(EVENT_TYPES.values()))
    type_index = array_position(event_types, col("event_type")).cast("int")
    encoded_df = events.filter(has_known_type()).select(
        "event_id", "track_id", type_index.alias("kind")
    )
    # Range partitioning cannot split duplicates of one event, so hot event IDs are deduplicated map-side first.
    is_hot_event = is_hot(events, "event_id")
    # The window's sort uses less memory than the two hash tables that distinct() would build after the shuffle.
    dedup_window = Window.partitionBy("event_id", "track_id", "kind").orderBy(
        "event_id"
    )
    return (
        encoded_df.filter(~is_hot_event)
        .union(encoded_df.filter(is_hot_event).distinct())
        .repartitionByRange("track_id", "event_id")
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
        .select("track_id", element_at(event_types, col("kind")).alias("event_type"))
    )


def _aggregate_by_track_and_month(events: DataFrame, *aggs: Column) -> DataFrame:
    # Group by month as a date, so only the aggregated rows need string formatting.
    grouped = filter_valid_events(events).groupBy(
        "track_id", trunc(to_date("event_ts"), "month").alias("month")
    )
    return grouped.agg(*aggs).withColumn("month", date_format("month", "yyyy-MM"))


def _event_type_count_aggs(condition: Column | bool = True) -> list[Column]:
    event_type = col("event_type")
    return [
        count_if((event_type == type_name) & condition).alias(name)
        for name, type_name in EVENT_TYPES.items()
    ]
