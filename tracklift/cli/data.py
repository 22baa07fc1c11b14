"""Commands that validate, build and maintain the tables used for model training and scoring."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tracklift.cli.common import (
    Commands,
    add_output_option,
    read_input,
    show,
    write_or_show,
)
from tracklift.operators.audit import audit_raw_tables
from tracklift.operators.history import compute_monthly_control_totals
from tracklift.plans import feature_etl, history_upkeep, intake
from tracklift.sources.feature_store import FeatureStore
from tracklift.sources.schemas import INPUT_TABLES, RAW_TABLES
from tracklift.sources.tables import read_parquet, read_tables


def register(commands: Commands) -> None:
    commands.add(audit, "raw_dir")
    commands.add(etl, "raw_dir", "output_dir")
    command = commands.add(publish, "raw_dir", "store_dir")
    command.add_argument(
        "--buckets",
        type=int,
        help="for a new store; by default as many as suit this load",
    )
    add_output_option(commands.add(sql, "store_dir", "query"))
    commands.add(load_history, "history_path").add_argument("deliveries", nargs="+")
    commands.add(merge_events, "history_path", "events_path", "store_dir")
    command = commands.add(
        refresh_features, "delivery_path", "tracks_path", "store_dir"
    )
    command.add_argument("delivery_number", type=int)
    commands.add(ingest, "uploads_path", "output_dir")
    commands.add(validate, "candidates_path", "output_dir")


def audit(spark: SparkSession, args: Namespace) -> None:
    """Count the rows and data quality issues in the raw tables."""
    show(
        dict(audit_raw_tables(*read_tables(spark, args.raw_dir, *RAW_TABLES)).collect())
    )


def etl(spark: SparkSession, args: Namespace) -> None:
    """Write the three feature tables and their statistics."""
    feature_etl.run_feature_etl(spark, args.raw_dir, args.output_dir)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Load the feature tables into the feature store."""
    store = FeatureStore(spark, args.store_dir)
    if args.buckets:
        store.create(args.buckets)
    feature_etl.publish_features(spark, args.raw_dir, store).show(truncate=False)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the feature store."""
    write_or_show(FeatureStore(spark, args.store_dir).sql(args.query), args)


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Load monthly deliveries into the history table."""
    history = history_upkeep.load_monthly_deliveries(
        spark, args.deliveries, args.history_path
    )
    compute_monthly_control_totals(history).orderBy("month", ascending=False).show()


def merge_events(spark: SparkSession, args: Namespace) -> None:
    """Merge raw events into monthly counts initialized from the history table."""
    store = history_upkeep.MergedHistory(spark, args.store_dir)
    store.start_from(
        read_parquet(spark, args.history_path, INPUT_TABLES["engagement_history"])
    )
    store.merge(read_parquet(spark, args.events_path, INPUT_TABLES["listening_events"]))


def refresh_features(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored history features with one delivery."""
    delivery_df = read_input(spark, args.delivery_path, "engagement_history")
    tracks = read_parquet(spark, args.tracks_path, INPUT_TABLES["tracks"])
    history_upkeep.HistoryFeatureStore(spark, args.store_dir).refresh(
        delivery_df, tracks, args.delivery_number
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse a table of uploaded CSV files into typed candidate records."""
    uploads = read_parquet(spark, args.uploads_path, INPUT_TABLES["candidate_files"])
    show(
        dict(
            intake.ingest_uploads(uploads, args.output_dir)
            .groupBy("status")
            .count()
            .collect()
        )
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Separate valid candidates from rejected ones."""
    validated_df = intake.run_candidate_validation(
        read_input(spark, args.candidates_path, "candidate_tracks"), args.output_dir
    )
    show(
        validated_df.selectExpr(
            "count_if(is_valid) AS valid", "count_if(NOT is_valid) AS rejected"
        )
        .first()
        .asDict()
    )
