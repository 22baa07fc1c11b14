"""Helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, struct
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return struct(*alias_columns(fields))


def constant(value: float | None) -> Column:
    """Return ``value`` as a double literal, or a typed null for None."""
    return lit(value).cast("double")


def complex_literal(
    value: Sequence[Any] | Mapping[str, Any], data_type: DataType | str
) -> Column:
    """Build an array or map literal of any size. Pass structs as dicts.

    ``F.lit`` would call the JVM once per element. This sends a single JSON string, which Spark constant-folds.
    """
    return from_json(lit(json.dumps(value)), data_type)
