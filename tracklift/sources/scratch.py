"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tracklift.sources import files
from tracklift.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklift-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint folder is set so ``DataFrame.checkpoint`` and Spark ML boosting can truncate lineage."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tracklift/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back. The files are deleted on application exit.

    Use this before making multiple passes over a join result. The data survives executor loss, later passes benefit
    from column pruning, and Spark has accurate size statistics when deciding whether to broadcast it.
    """
    folder = new_run_folder(df.sparkSession, "stage")
    files.make_temporary_folder(df.sparkSession, folder)
    return write_table(df, f"{folder}/rows")
