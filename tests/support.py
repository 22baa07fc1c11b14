"""Test helpers for comparing results, inspecting query plans, and reading input tables without Spark."""

import os
import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklift.sources.schemas import INPUT_TABLES

NAN = float("nan")
INF = float("inf")


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are treated as distinct."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def rank_correlation(left: pd.Series, right: pd.Series) -> float:
    not_null = left.notna() & right.notna()
    return left[not_null].rank().corr(right[not_null].rank())


def count_concordant_pairs(
    scores: pd.Series, relevance: pd.Series
) -> tuple[float, int]:
    """Return the concordant and total counts of relevant-irrelevant pairs. Ties count as 0.5 concordant."""
    score_diffs = (
        scores[relevance == 1].to_numpy()[:, None] - scores[relevance == 0].to_numpy()
    )
    return (score_diffs > 0).sum() + (score_diffs == 0).sum() / 2, score_diffs.size


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    df.collect()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return row_counts


def get_max_codegen_method_size(df: DataFrame) -> int:
    """Return the size of the largest generated method, in bytes.

    The JVM does not JIT-compile methods over 8,000 bytes, and Spark cannot compile methods over 64 KB.
    """
    code = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
