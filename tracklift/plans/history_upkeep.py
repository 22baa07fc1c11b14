"""Incremental updates to the stored engagement history and its derived features."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, when

from tracklift.execution import cached, logged, run_concurrently
from tracklift.operators import events as event_ops
from tracklift.operators.history import (
    COUNT_COLUMNS,
    HISTORY_FEATURES,
    SUMMARY_SCHEMA,
    merge_summaries,
    compute_monthly_totals,
    summarize_history,
    with_history_features,
)
from tracklift.sources.incremental import AppendOnlyTable, DeduplicationLog, UpsertTable
from tracklift.sources.schemas import INPUT_TABLES
from tracklift.sources.tables import read_by_suffix, restore_empty_strings


@logged("History load")
def load_monthly_deliveries(
    spark: SparkSession, deliveries: Sequence[str], history_path: str
) -> DataFrame:
    """Load deliveries (Parquet or CSV) into a history table partitioned by month, and return the full table.

    Rows are not filtered or deduplicated. Reloading a month overwrites only that month's partition.
    """
    schema = INPUT_TABLES["engagement_history"]
    if not deliveries:
        raise ValueError("There are no deliveries to load")
    delivery_dfs = run_concurrently(
        spark, *(partial(read_by_suffix, spark, path, schema) for path in deliveries)
    )
    writer = reduce(DataFrame.unionByName, delivery_dfs).write.partitionBy("month")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        history_path
    )
    return restore_empty_strings(
        spark.read.schema(schema).parquet(history_path), ["month"]
    ).select(schema.names)


class MergedHistory:
    """Monthly counts per track, updated incrementally from raw events with no cutoff for late arrivals.

    ``merge_action`` records the last merge operation on each row: ``inserted``, ``updated``, or ``unchanged``
    if no merge has affected it.
    """

    _COUNTS = f"track_id STRING, month STRING, {', '.join(f'{name} BIGINT' for name in COUNT_COLUMNS)}"

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{self._COUNTS}, merge_action STRING"
        self._months = UpsertTable(
            spark, f"{path}/months", schema, ["track_id", "month"], partition_by="month"
        )
        self._increments = AppendOnlyTable(spark, f"{path}/increments", self._COUNTS)
        self._seen = DeduplicationLog(spark, f"{path}/event_ids", "event_id")

    def start_from(self, history: DataFrame) -> None:
        """Initialize the store with the monthly totals of ``history``. No-op if it is already initialized."""
        self._months.upsert(
            compute_monthly_totals(history).withColumn(
                "merge_action", lit("unchanged")
            ),
            batch=0,
        )

    @logged("Event merge")
    def merge(self, events: DataFrame) -> None:
        """Deduplicate events against earlier batches and add the new ones to the monthly counts.

        Events are considered processed once their increments are written. If a run fails before applying them, the
        next run applies them, so each event is counted exactly once.
        """
        batch_id = self._increments.last_batch(default=0) + 1
        with self._seen.unseen(
            events.select(*event_ops.COUNTED_COLUMNS), batch_id
        ) as new_events:
            self._increments.append(
                event_ops.count_monthly_events(new_events), batch_id
            )
        for pending_batch_id in range(
            (self._months.last_batch() or 0) + 1, batch_id + 1
        ):
            increments = self._increments.read_batches([pending_batch_id]).drop("batch")
            self._months.upsert(
                self._months.added_to_stored(increments), pending_batch_id
            )

    def read(self) -> DataFrame:
        return self._months.read()


class HistoryFeatureStore:
    """History features for tracks in the catalog, refreshed incrementally from each new delivery.

    A mergeable summary is stored with each track's features, so a refresh reads no earlier history and upserts
    only the tracks in the delivery. ``merge_action`` records how the latest delivery affected each row.
    """

    _SCHEMA = f"""
        track_id STRING, {", ".join(f"{name} DOUBLE" for name in HISTORY_FEATURES)}, feature_updated_at TIMESTAMP,
        merge_action STRING, delivery BIGINT, summary STRUCT<{SUMMARY_SCHEMA}>"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self._SCHEMA, ["track_id"])

    @logged("Feature refresh")
    def refresh(self, history: DataFrame, tracks: DataFrame, delivery: int) -> None:
        """Merge a delivery's ``history`` rows unless already applied. Delivery numbers must be increasing."""
        if self._table.has_batch(delivery):
            return
        with cached(
            summarize_history(history).join(tracks, "track_id", "left_semi")
        ) as incoming:
            refreshed = self._table.beside_stored(incoming).select(
                "track_id",
                "merge_action",
                merge_summaries(col("stored.summary"), col("incoming.summary")).alias(
                    "summary"
                ),
                current_timestamp().alias("feature_updated_at"),
                lit(delivery).alias("delivery"),
            )
            self._table.upsert(with_history_features(refreshed), delivery)

    def read(self) -> DataFrame:
        is_latest_delivery = col("delivery") == lit(self._table.last_batch())
        merge_action = when(is_latest_delivery, col("merge_action")).otherwise(
            "unchanged"
        )
        return (
            self._table.read()
            .withColumn("merge_action", merge_action)
            .drop("delivery", "summary")
        )
