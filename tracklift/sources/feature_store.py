"""The feature store: three catalog tables with declared schemas, bucketed identically for shuffle-free joins."""

import hashlib
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tracklift.execution import (
    choose_partition_count,
    run_concurrently,
    get_shuffle_partitions,
)
from tracklift.sources import files
from tracklift.sources.schemas import FEATURE_TABLES
from tracklift.sources.tables import conform_to_schema

# Rows-per-bucket bounds for a store created by its first load, and Spark's default maximum bucket count.
MIN_BUCKET_ROWS = 1000
MAX_BUCKET_ROWS = 5_000_000
MAX_BUCKETS = 100_000


class MissingTableError(FileNotFoundError):
    """Raised when a feature table is unknown or has not been fully written."""


class FeatureStore:
    """Feature tables stored under ``location`` and registered in the session catalog as the database ``dataset``.

    Metadata is stored with the data, so any session can open a store that another session loaded.
    """

    def __init__(self, spark: SparkSession, location: str, dataset: str | None = None):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.dataset = (
            dataset
            or f"features_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self._database = "`" + self.dataset.replace("`", "``") + "`"
        self._layout_path = f"{self.location}/layout.json"

    def create(self, buckets: int | None = None) -> None:
        """Create the dataset and its tables if they do not exist. An existing store keeps its bucket count."""
        if not files.exists(self.spark, self._layout_path):
            files.write_json(
                self.spark,
                self._layout_path,
                {"buckets": buckets or get_shuffle_partitions(self.spark)},
            )
        for name in FEATURE_TABLES:
            self._declare(name)

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables, adding the load timestamp to every row.

        Nothing is written if any table lacks a declared column or has a null ``track_id``. A store that does
        not exist yet is sized for this load; to leave room for growth, ``create`` it with more buckets first.
        """
        for name in tables:
            self._require_known(name)
        conformed = {
            name: conform_to_schema(df, FEATURE_TABLES[name], name)
            for name, df in tables.items()
        }
        row_counts = run_concurrently(
            self.spark,
            *(partial(self._count_keyed, name, df) for name, df in conformed.items()),
        )
        buckets = choose_partition_count(
            self.spark, max(row_counts, default=0), MIN_BUCKET_ROWS, MAX_BUCKET_ROWS
        )
        self.create(min(buckets, MAX_BUCKETS))
        loaded_at = datetime.now(UTC)
        write_tasks = [
            partial(self._replace, name, df, loaded_at)
            for name, df in conformed.items()
        ]
        run_concurrently(self.spark, *write_tasks)

    def table(self, name: str) -> DataFrame:
        self._require_known(name)
        if not self._is_loaded(name):
            raise MissingTableError(
                f"Feature table {name} has not been loaded into {self.location}"
            )
        self._declare(name)
        self.spark.catalog.refreshTable(self._qualified(name))
        return self.spark.table(self._qualified(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all three tables by name. Raise ``MissingTableError`` if any is missing."""
        return {name: self.table(name) for name in FEATURE_TABLES}

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run ``query`` with the loaded tables registered as temporary views under their unqualified names."""
        for name in filter(self._is_loaded, FEATURE_TABLES):
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query, args=parameters)

    def _declare(self, name: str) -> None:
        if self.spark.catalog.tableExists(self._qualified(name)):
            return
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self._database, self.location],
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({FEATURE_TABLES[name].toDDL()}, feature_updated_at TIMESTAMP)
                USING parquet
                CLUSTERED BY (track_id) SORTED BY (track_id) INTO {self._buckets():d} BUCKETS
                LOCATION ?""",
            [self._qualified(name), f"{self.location}/{name}"],
        )

    def _replace(self, name: str, df: DataFrame, loaded_at: datetime) -> None:
        timestamped_df = df.withColumn("feature_updated_at", lit(loaded_at))
        # Use one task per bucket to write one file per bucket.
        timestamped_df.repartition(self._buckets(), "track_id").write.insertInto(
            self._qualified(name), overwrite=True
        )
        files.write_text(
            self.spark, f"{self.location}/{name}/_LOADED", loaded_at.isoformat()
        )

    def _is_loaded(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.location}/{name}/_LOADED")

    def _buckets(self) -> int:
        return files.read_json(self.spark, self._layout_path)["buckets"]

    def _qualified(self, name: str) -> str:
        return f"{self._database}.{name}"

    @staticmethod
    def _count_keyed(name: str, df: DataFrame) -> int:
        row_count, non_null_count = df.agg(count("*"), count("track_id")).first()
        if non_null_count < row_count:
            raise ValueError(
                f"{name} has {row_count - non_null_count} rows with a null track_id"
            )
        return row_count

    @staticmethod
    def _require_known(name: str) -> None:
        if name not in FEATURE_TABLES:
            raise MissingTableError(
                f"No feature table is called {name}; there are {', '.join(FEATURE_TABLES)}"
            )
