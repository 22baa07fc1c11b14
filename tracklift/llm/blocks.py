"""Helpers for applying NumPy functions to a text column in size-bounded blocks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklift.llm.corpus import temp_column_name

# Intermediate arrays are tens of times larger than a block's text. This size keeps them within the CPU cache.
BLOCK_BYTES = 1 << 20

# Spark's default 64 MB batch limit costs each task several hundred MB in JVM and Python buffers, with no speedup.
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"

BlockFunction = Callable[..., Mapping[str, Any]]


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat UTF-8 bytes and offsets for non-null ``texts``. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``block_bytes``. Texts are never split, so a block overruns by at most its last text."""
    block_ids = get_text_bytes(texts)[1][:-1] // block_bytes
    split_points = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(split_points))


def sizes_to_offsets(sizes: Any) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows of ``values`` within each segment. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    return sums


def to_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Compute a 64-bit hash of each unsigned value using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9 & (2**64 - 1)
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB & (2**64 - 1)
    return values ^ (values >> 31)


def apply_block_udf(
    func: BlockFunction, schema: str, *inputs: Column, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply ``func`` to blocks of rows as an Arrow UDF and return a struct column.

    The first input must be a non-null text column, and determines the block boundaries. ``func`` receives one Arrow
    array per input and returns one value per row for each field of ``schema``. Also sets a small Arrow batch size
    limit on the active session if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SIZE_SETTING, None) is None:
        conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in block_slices(columns[0], block_bytes)
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(*inputs)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting existing columns with the same names."""
    temp_col = temp_column_name("fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
