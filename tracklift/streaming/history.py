"""Incrementally update history features from monthly rows, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracklift.operators.history import (
    HISTORY_FEATURES,
    summarize_history,
    with_history_features,
)
from tracklift.sources.incremental import UpsertTable
from tracklift.sources.tables import read_stream
from tracklift.streaming.runner import TriggerConfig, start_upsert_stream


class HistoryFeatureStream:
    """Runs the batch ETL's history aggregation as a stream, keeping one fixed-size summary per track in state."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        schema = f"track_id STRING, history_rows BIGINT, {', '.join(f'{name} DOUBLE' for name in HISTORY_FEATURES)}"
        self.features = UpsertTable(
            spark, f"{output_dir}/history_features", schema, key=["track_id"]
        )

    def start(
        self, history_path: str, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        history = read_stream(
            self.spark,
            history_path,
            "engagement_history",
            trigger_config.files_per_batch,
        )
        features = with_history_features(summarize_history(history))
        output_df = features.select(
            "track_id", "summary.history_rows", *HISTORY_FEATURES
        )
        return start_upsert_stream(
            output_df, self.features, self.output_dir, trigger_config
        )

    def read(self) -> DataFrame:
        return self.features.read()
