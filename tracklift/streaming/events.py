"""Streaming engagement aggregations over raw listening events.

Events can arrive weeks late and be redelivered long after the original, so no watermark is safe. They are
deduplicated by ID using Spark's state store, then counted and added to the stored totals for their event day or month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracklift.execution import run_concurrently
from tracklift.operators import events as event_ops
from tracklift.sources.incremental import AppendOnlyTable, UpsertTable
from tracklift.sources.schemas import INPUT_TABLES, TEXT, build_schema
from tracklift.sources.tables import read_parquet, read_stream
from tracklift.streaming.runner import TriggerConfig, start_deduplicated_stream

_COUNT_COLUMNS_DDL = ", ".join(f"{name} BIGINT" for name in event_ops.EVENT_TYPES)

_DAILY_INPUT_COLUMNS = [*event_ops.COUNTED_COLUMNS, "received_ts"]
_MONTHLY_INPUT_COLUMNS = [*_DAILY_INPUT_COLUMNS, "completion"]


class MonthlyHistoryStream:
    """Aggregates events into monthly ``engagement_history`` rows and writes invalid events to ``rejected``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        column_types = {
            name: INPUT_TABLES["listening_events"][name].dataType
            for name in _MONTHLY_INPUT_COLUMNS
        }
        self.rejected = AppendOnlyTable(
            spark,
            f"{output_dir}/rejected_events",
            build_schema(**column_types, reason=TEXT),
        )
        self.months = UpsertTable(
            spark,
            f"{output_dir}/monthly_history",
            f"track_id STRING, month STRING, {_COUNT_COLUMNS_DDL}, completion_sum DOUBLE, completion_count BIGINT",
            key=["track_id", "month"],
            partition_by="month",
        )

    def start(
        self, events_path: str, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        events = read_stream(
            self.spark, events_path, "listening_events", trigger_config.files_per_batch
        )
        return start_deduplicated_stream(
            events.select(_MONTHLY_INPUT_COLUMNS),
            "event_id",
            self._take,
            self.output_dir,
            trigger_config,
        )

    def read(self) -> DataFrame:
        return event_ops.to_engagement_history(self.months.read())

    def _take(self, new_events: DataFrame, batch_id: int) -> None:
        rejected_events = new_events.withColumn(
            "reason", event_ops.rejection_reason()
        ).filter("reason IS NOT NULL")
        counts = event_ops.count_monthly_events(
            new_events, *event_ops.completion_aggs()
        )
        run_concurrently(
            self.spark,
            lambda: self.rejected.append(rejected_events, batch_id),
            lambda: self.months.accumulate(counts, batch_id),
        )


class DailyEngagementStream:
    """Counts events per day and genre. Events that arrive more than a day late are counted separately."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.days = UpsertTable(
            spark,
            f"{output_dir}/daily_engagement",
            f"event_date DATE, genre STRING, {_COUNT_COLUMNS_DDL}, late_events BIGINT",
            key=["event_date", "genre"],
        )

    def start(
        self,
        events_path: str,
        tracks_path: str,
        trigger_config: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        """Start the query, reloading the track catalog on every micro-batch to pick up new tracks."""

        def process_batch(new_events: DataFrame, batch_id: int) -> None:
            tracks = read_parquet(self.spark, tracks_path, INPUT_TABLES["tracks"])
            self.days.accumulate(
                event_ops.count_daily_events_by_genre(new_events, tracks), batch_id
            )

        events = read_stream(
            self.spark, events_path, "listening_events", trigger_config.files_per_batch
        )
        valid_events = event_ops.filter_valid_events(events).select(
            _DAILY_INPUT_COLUMNS
        )
        return start_deduplicated_stream(
            valid_events, "event_id", process_batch, self.output_dir, trigger_config
        )

    def read(self) -> DataFrame:
        return self.days.read()
