"""Top-N, ranks and running totals by score, without moving a whole group into a single partition.

All functions use the same sort order: score descending, null and NaN tied for last, ties broken by key ascending.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    get,
    isnull,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tracklift.execution import choose_partition_count
from tracklift.functions.basics import complex_literal, alias_columns
from tracklift.functions.numeric import nan_to_null, coalesce_zero, integer_divide
from tracklift.sources.scratch import materialize

# Rows per slice (a range partition of the global order): enough to justify a task, few enough to sort in memory.
MIN_SLICE_ROWS = 400
MAX_SLICE_ROWS = 5_000_000
MAX_SLICES = 16_384

# The largest top-N result that is merged in a single task.
MAX_GATHERED_ROWS = 10_000

# Sample size for estimating the range boundaries between slices.
SAMPLE_ROWS_PER_SLICE = 200
MAX_SAMPLE_ROWS = 500_000


def score_desc_order(
    score: str, tiebreakers: Sequence[str] = ("track_id",)
) -> list[Column]:
    return [desc_nulls_last(nan_to_null(score)), *map(asc_nulls_last, tiebreakers)]


def get_top_n(
    rows: DataFrame,
    score: str,
    count: int,
    rank: str,
    tiebreakers: Sequence[str] = ("track_id",),
) -> DataFrame:
    """Return the top ``count`` rows by score, numbered from 1 in the column ``rank``.

    For a small ``count``, each task emits only its local top rows. For a large one, all rows are ranked and filtered.
    """
    if count > MAX_GATHERED_ROWS:
        tiebreak_key = struct(
            *(
                field
                for name in tiebreakers
                for field in (isnull(name).alias(f"_no_{name}"), name)
            )
        )
        ranked_df = with_running_totals(
            materialize(rows).withColumn("_ties", tiebreak_key), score, key="_ties"
        )
        return ranked_df.filter(col("k") <= count).select(
            *rows.drop(rank).columns, col("k").alias(rank)
        )
    order = score_desc_order(score, tiebreakers)
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn(rank, row_number().over(Window.orderBy(*order)).cast("long"))
    )


def get_top_n_per_group(
    rows: DataFrame, score: str, count: int, rank: str, by: Sequence[str]
) -> DataFrame:
    """Return the top ``count`` rows of each group by score, numbered from 1 in the column ``rank``."""
    # Up to this threshold Spark applies the limit per group before the shuffle, so hot groups do not cause skew.
    if count <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            rank,
            row_number().over(
                Window.partitionBy(*by).orderBy(*score_desc_order(score))
            ),
        )
    else:
        ranked_df = with_rank(rows, score, rank, by)
    return ranked_df.filter(col(rank) <= count).withColumn(rank, col(rank).cast("int"))


def with_rank(
    rows: DataFrame, score: str, rank: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the rows of each group from 1, highest score first. See ``with_running_totals`` for input requirements."""
    return with_running_totals(rows, score, by=by).select(
        *rows.columns, col("k").alias(rank)
    )


def with_running_totals(
    rows: DataFrame,
    score: str,
    sums: Sequence[str] = (),
    by: Sequence[str] = (),
    key: str = "track_id",
) -> DataFrame:
    """Add each row's rank ``k``, its group's size ``n``, and ``running_<x>`` and ``total_<x>`` for each of ``sums``.

    ``by`` defines the groups, within which ``key`` must be unique; the summed columns must not be null. ``rows`` is
    scanned several times, so it should be a materialized table or a narrow transformation of one.

    Rows are range partitioned by (group, score, key) into slices of about equal size, one per task. A window computes
    running sums within each slice, and the totals of the preceding slices are added as offsets. Boundaries can fall
    within a group or a run of tied scores, so neither a hot group nor a frequent score causes skew. The rows are
    shuffled once and returned in sorted order.
    """
    keyed_df = rows.withColumn("_descent", coalesce(0.0 - col(score), lit(math.nan)))
    keyed_df = keyed_df.withColumn("_order", struct(*by, "_descent", key))
    boundaries = _sample_range_boundaries(keyed_df, "_order")
    sliced_df = with_bucket(keyed_df, "_order", boundaries, "_slice").drop("_order")

    measures = {"rows": lit(1), **{name: col(name) for name in sums}}
    slice_window = Window.partitionBy("_slice", *by).orderBy("_descent", key)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums_df = sliced_df.repartitionById(len(boundaries) + 1, "_slice").select(
        "*",
        *(
            F.sum(value).over(running_window).alias(f"_so_far_{name}")
            for name, value in measures.items()
        ),
        *(
            F.sum(value).over(total_window).alias(f"_in_slice_{name}")
            for name, value in measures.items()
        ),
        _piece(by),
    )

    total_exprs = {}
    for name in measures:
        total_exprs[f"running_{name}"] = col(f"_so_far_{name}") + coalesce_zero(
            f"_before_{name}"
        )
        total_exprs[f"total_{name}"] = coalesce(f"_in_list_{name}", f"_in_slice_{name}")
    return (
        slice_sums_df.join(
            broadcast(_compute_slice_offsets(sliced_df, measures, by)), "_piece", "left"
        )
        .select(*rows.columns, *alias_columns(total_exprs))
        .withColumnsRenamed({"running_rows": "k", "total_rows": "n"})
    )


def with_bucket(
    rows: DataFrame, column: str, boundaries: Sequence[Any], bucket: str
) -> DataFrame:
    """Add ``bucket``, the number of ``boundaries`` less than or equal to ``column``.

    ``boundaries`` must be sorted ascending, with struct values given as dicts. The lookup is a binary search with one
    projection per step, which keeps it within Spark's codegen.
    """
    value = col(column)
    bucket_index = col(bucket)
    value_type = rows.schema[column].dataType
    rows = rows.withColumn(bucket, lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        step = 1 << level
        midpoints = complex_literal(
            boundaries[step - 1 :: 2 * step], ArrayType(value_type)
        )
        rows = rows.withColumn(
            bucket,
            bucket_index * 2
            + when(get(midpoints, bucket_index) <= value, 1).otherwise(0),
        )
    return rows


def _piece(by: Sequence[str]) -> Column:
    """Return the (slice, group) join key. Struct fields are compared null-safely, so null group keys also match."""
    return struct("_slice", *by).alias("_piece")


def _compute_slice_offsets(
    sliced_df: DataFrame, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """For each slice of a group that spans several, compute the sums over preceding slices and over the whole group.

    The result has at most two rows per boundary, regardless of the number of input rows and groups.
    """
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced_df.groupBy("_slice", *by)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .select(
            _piece(by),
            F.count("*").over(group_window).alias("_pieces"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"_in_list_{name}")
                for name in measures
            ),
        )
        .filter("_pieces > 1")
    )


def _sample_range_boundaries(rows: DataFrame, column: str) -> list[Any]:
    """Estimate boundaries that split ``column`` evenly from a bounded sample. They affect load balance, not results."""
    row_count = rows.count()
    slice_count = min(
        choose_partition_count(
            rows.sparkSession, row_count, MIN_SLICE_ROWS, MAX_SLICE_ROWS
        ),
        MAX_SLICES,
    )
    if slice_count == 1:
        return []
    sample_size = min(slice_count * SAMPLE_ROWS_PER_SLICE, MAX_SAMPLE_ROWS, row_count)
    sample_df = rows.sample(sample_size / row_count, seed=0).agg(
        sort_array(collect_list(column)).alias("sample")
    )
    indices = sequence(lit(1).cast("long"), lit(slice_count - 1))
    boundaries = transform(
        indices,
        lambda i: get(
            "sample", integer_divide(i * size("sample"), slice_count).cast("int")
        ),
    )
    return json.loads(sample_df.select(to_json(boundaries)).first()[0])
