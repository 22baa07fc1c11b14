"""Helpers for starting streaming queries that write micro-batches to incremental tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracklift.execution import cached
from tracklift.session import DEFAULT_CONF
from tracklift.sources.incremental import UpsertTable

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every ``interval`` (e.g. "1 minute") or, if unset, process all available data and stop."""

    interval: str | None = None
    files_per_batch: int | None = None


def start_stream(
    stream: DataFrame,
    handle_batch: BatchHandler,
    output_dir: str,
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return writer.foreachBatch(handle_batch).trigger(**trigger).start()


def start_deduplicated_stream(
    stream: DataFrame,
    id_column: str,
    handle_batch: BatchHandler,
    output_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Deduplicate on ``id_column`` across all micro-batches and pass the new rows to ``handle_batch``.

    The checkpointed state retains every ID seen, so it is stored off-heap unless the session config overrides this.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation: state is committed only if the batch is consumed, and a replay may skip all writes.
            batch_df.count()
            handle_batch(batch_df, batch_id)

    conf = stream.sparkSession.conf
    unset_keys = [
        key
        for key in DEFAULT_CONF
        if ".stateStore." in key and conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            conf.set(key, DEFAULT_CONF[key])
        return start_stream(
            stream.dropDuplicates([id_column]),
            process_batch,
            output_dir,
            trigger_config,
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


def start_upsert_stream(
    aggregates: DataFrame,
    table: UpsertTable,
    output_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the groups updated in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # This batch was already written, but it must still be consumed to commit the aggregation state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, batch_id)

    return start_stream(
        aggregates, upsert_batch, output_dir, trigger_config, mode="update"
    )
