"""Parquet and CSV table I/O with schema enforcement.

All readers return the declared column order and types, and replace NaN with null.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from tracklift.execution import run_concurrently
from tracklift.functions.numeric import nan_to_null
from tracklift.sources import files
from tracklift.sources.schemas import DOUBLE, INPUT_TABLES, OPTIONAL_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"Missing columns in {source}: {', '.join(columns)}")
        self.columns = list(columns)


def find_missing_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` missing from ``rows``. Matching is case-insensitive, like Spark's column resolution."""
    existing = {name.lower() for name in rows.columns}
    return [name for name in columns if name.lower() not in existing]


def get_available_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` present in ``rows``, deduplicated and in the given order."""
    missing = find_missing_columns(rows, columns)
    return [name for name in dict.fromkeys(columns) if name not in missing]


def require_columns(
    rows: DataFrame, required: Iterable[str], source: str = "the input"
) -> None:
    if missing := find_missing_columns(rows, required):
        raise MissingColumnsError(source, missing)


def require_unique(rows: DataFrame, key: str, source: str) -> None:
    duplicate = rows.groupBy(key).count().where("count > 1").first()
    if duplicate:
        raise ValueError(
            f"{source} repeats {key} {duplicate[key]!r} ({duplicate['count']} rows)"
        )


def conform_to_schema(
    rows: DataFrame, schema: StructType, source: str, *, lenient: bool = False
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to their declared types.

    A value that cannot be cast fails the job, or becomes null if ``lenient`` is set.
    """
    require_columns(
        rows, [name for name in schema.names if name not in OPTIONAL_COLUMNS], source
    )
    rows = rows.select(get_available_columns(rows, schema.names))
    conversions = {}
    for field in rows.schema:
        target_type = schema[field.name].dataType
        if field.dataType != target_type:
            column = col(field.name)
            conversions[field.name] = (
                column.try_cast(target_type) if lenient else column.cast(target_type)
            )
        if target_type == DOUBLE:
            conversions[field.name] = nan_to_null(
                conversions.get(field.name, field.name)
            )
    return rows.withColumns(conversions)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder and conform it to ``schema``.

    The footer schema is checked first. Otherwise Spark would fill missing columns with nulls and fail on integer
    columns stored as doubles, which is how pandas stores integers with missing values.
    """
    stored_types = {
        field.name.lower(): field.dataType for field in spark.read.parquet(path).schema
    }
    read_schema = StructType()
    for field in schema:
        if stored_type := stored_types.get(field.name.lower()):
            read_schema.add(
                field.name,
                stored_type if isinstance(stored_type, NumericType) else field.dataType,
            )
    return conform_to_schema(spark.read.schema(read_schema).parquet(path), schema, path)


def read_by_suffix(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet if ``path`` ends in ``.parquet``, else CSV with a header. Unparseable CSV numbers become null."""
    if path.rstrip("/").lower().endswith(".parquet"):
        return read_parquet(spark, path, schema)
    # Validate headers so that files with different column orders are not silently misaligned.
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    return conform_to_schema(raw_df, schema, path, lenient=True)


def get_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``<folder>/<name>.parquet``."""
    return read_parquet(spark, get_table_path(folder, name), INPUT_TABLES[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently, reporting all missing columns in a single error."""
    missing = []

    def try_read(name: str) -> DataFrame | None:
        try:
            return read_table(spark, folder, name)
        except MissingColumnsError as error:
            missing.extend(f"{name}.{column}" for column in error.columns)
            return None

    tables = run_concurrently(spark, *(partial(try_read, name) for name in names))
    if missing:
        raise MissingColumnsError(folder, sorted(missing))
    return tables


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using the schema of the input table ``name``."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return conform_to_schema(reader.parquet(path), INPUT_TABLES[name], path)


def require_safe_to_overwrite(
    spark: SparkSession, path: str, inputs: Sequence[str] = ()
) -> None:
    """Raise if ``path`` contains an input or files not written by Spark, so a mistyped path cannot cause data loss."""
    if any(
        f"{files.qualify_path(spark, source)}/".startswith(
            f"{files.qualify_path(spark, path)}/"
        )
        for source in inputs
    ):
        raise FileExistsError(
            f"{path} holds an input of this job and cannot be its output"
        )
    if unexpected_files := [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(("part-", "_", "."))
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_files[0]}, which is no part of an earlier output"
        )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing or partially written table, and read the result back."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables concurrently with ``write_table``, each to ``<folder>/<name>.parquet``."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, get_table_path(folder, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def restore_empty_strings(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Restore empty-string partition values, which Spark reads back as null. The columns must have no real nulls."""
    return rows.fillna("", list(partition_columns)) if partition_columns else rows


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records (statistics, metrics), using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
