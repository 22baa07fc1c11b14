"""ETL job that builds the three feature tables from the raw catalog, history and campaigns."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.execution import cached, logged, run_concurrently
from tracklift.operators.audit import audit_feature_tables
from tracklift.operators.features import build_feature_tables
from tracklift.operators.scaling import FeatureStatistics, with_normalized
from tracklift.sources import files
from tracklift.sources.feature_store import FeatureStore, MissingTableError
from tracklift.sources.schemas import FEATURE_TABLES, RAW_TABLES
from tracklift.sources.tables import (
    read_parquet,
    read_tables,
    require_unique,
    get_table_path,
    write_tables,
)

STATISTICS_FILE = "normalization_stats.json"


@logged("Feature ETL")
def run_feature_etl(
    spark: SparkSession, raw_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write the feature tables and their statistics to ``output_dir``, and return the written tables by name.

    Nothing is written if a raw table is missing a column or the catalog contains duplicate track IDs.
    """
    tracks, history, campaigns = read_tables(spark, raw_dir, *RAW_TABLES)
    tables = build_feature_tables(tracks, history, campaigns)
    with cached(tables["track_features"]) as unscaled:
        statistics, _ = run_concurrently(
            spark,
            lambda: FeatureStatistics.fit(unscaled, campaigns),
            lambda: require_unique(tracks, "track_id", "The catalog"),
        )
        output_tables = write_tables(
            output_dir,
            {**tables, "track_features": with_normalized(unscaled, statistics.scales)},
        )
    statistics.save(spark, f"{output_dir}/{STATISTICS_FILE}")
    return output_tables


def read_feature_tables(spark: SparkSession, features_dir: str) -> dict[str, DataFrame]:
    """Read the output of ``run_feature_etl``, raising ``MissingTableError`` if a table is missing or incomplete."""
    missing_tables = [
        name
        for name in FEATURE_TABLES
        if not files.exists(spark, f"{get_table_path(features_dir, name)}/_SUCCESS")
    ]
    if missing_tables:
        raise MissingTableError(
            f"{features_dir} lacks {', '.join(missing_tables)}; run the feature ETL first"
        )
    return {
        name: read_parquet(spark, get_table_path(features_dir, name), schema)
        for name, schema in FEATURE_TABLES.items()
    }


@logged("Feature store load")
def publish_features(
    spark: SparkSession, raw_dir: str, store: FeatureStore
) -> DataFrame:
    """Rebuild the feature tables from ``raw_dir``, load them into ``store`` and return an audit of its tables."""
    store.load(build_feature_tables(*read_tables(spark, raw_dir, *RAW_TABLES)))
    return audit_feature_tables(store.tables())
