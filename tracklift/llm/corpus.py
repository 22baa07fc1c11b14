"""Corpus table schemas and readers, and column expressions shared by all operators."""

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, translate
from pyspark.sql.types import StructType

from tracklift.functions.basics import ColumnOrName
from tracklift.sources import files
from tracklift.sources.tables import read_parquet, get_table_path

CORPUS_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id STRING, text STRING",
    "pages": "page_id BIGINT, url STRING",
}

# A single-file table with a row count in this range likely has one row group, but is large enough to parallelize.
REPARTITION_ROW_RANGE = range(2_000, 200_000)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_parquet(
        spark, get_table_path(data_dir, name), StructType.fromDDL(CORPUS_TABLES[name])
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a single small file across all cores to avoid a one-task stage."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    if (
        files.is_file(spark, get_table_path(data_dir, "documents"))
        and documents_df.count() in REPARTITION_ROW_RANGE
    ):
        return documents_df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents_df


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def lower_ascii(column: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of the Unicode version."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**18}"
