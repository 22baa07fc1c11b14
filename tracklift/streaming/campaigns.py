"""Streaming uplift and cost-effectiveness metrics per promotion type, updated as campaign results arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when
from pyspark.sql.streaming import StreamingQuery

from tracklift.functions.arms import has_treatment_and_outcome
from tracklift.functions.engagement import per_dollar
from tracklift.functions.numeric import coalesce_zero, total
from tracklift.sources.incremental import UpsertTable
from tracklift.sources.tables import read_stream
from tracklift.streaming.runner import TriggerConfig, start_upsert_stream


class PromotionMonitor:
    """Maintains running aggregates for each promotion type and the control arm. Uplift is computed at read time."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.totals = UpsertTable(
            spark,
            f"{output_dir}/arm_totals",
            "t BIGINT, promotion_type STRING, tracks BIGINT, mean_streams DOUBLE, total_budget_usd DOUBLE",
            key=["t", "promotion_type"],
        )

    def start(
        self, campaigns_path: str, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        totals_df = (
            read_stream(
                self.spark, campaigns_path, "campaigns", trigger_config.files_per_batch
            )
            .filter(has_treatment_and_outcome())
            # Group all control rows together, ignoring any promotion type left over from a cancelled booking.
            .groupBy(
                "t", when(col("t") == 1, col("promotion_type")).alias("promotion_type")
            )
            .agg(
                count("*").alias("tracks"),
                avg("streams").alias("mean_streams"),
                total("promotion_budget_usd").alias("total_budget_usd"),
            )
        )
        return start_upsert_stream(
            totals_df, self.totals, self.output_dir, trigger_config
        )

    def read(self) -> DataFrame:
        """Return each promotion type's observed uplift over the control arm and incremental streams per dollar."""
        totals_df = self.totals.read()
        control_mean = totals_df.filter("t = 0").agg(F.max("mean_streams")).scalar()
        uplift = coalesce_zero(col("mean_streams") - col("control_mean"))
        return (
            totals_df.filter("t = 1")
            .withColumn("control_mean", control_mean)
            .select(
                "promotion_type",
                col("tracks").alias("treated_count"),
                col("mean_streams").alias("treated_mean"),
                "control_mean",
                uplift.alias("observed_uplift"),
                "total_budget_usd",
                per_dollar(uplift * col("tracks"), "total_budget_usd").alias(
                    "streams_per_usd"
                ),
            )
        )
