"""Parsing of uploaded candidate CSV files, stored as one table row per file.

Each file has its own header, so columns are resolved per file, which Spark's CSV reader cannot do. Multiline records
are not supported.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType

from tracklift.functions.basics import alias_columns, make_struct
from tracklift.sources.schemas import BIGINT, DOUBLE, SCORING_INPUT_SCHEMA

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Accepted numeric formats. A cast alone would also accept "NaN", "Infinity", "1d" and hexadecimals.
_NUMBER_PATTERNS = {
    BIGINT: r"\A[+-]?\d++\z",
    DOUBLE: r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}


def refused_files(uploads: DataFrame) -> DataFrame:
    """Return the files whose header lacks required columns, with the missing names. An empty file lacks them all."""
    return (
        _with_headers(uploads)
        .filter(size("missing_columns") > 0)
        .select("file_id", "file_name", "missing_columns")
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each non-empty record of the accepted files into its file ID, line number, ``status`` and typed values.

    ``status`` is ``bad_shape`` for a wrong number of fields (all values are null), ``bad_number`` for an
    unparseable number (only that value is null), and otherwise ``ok``. Empty fields are null.
    ``line`` holds the raw text of the records that are not ``ok``.
    """
    # Splitting fields and validating numbers is expensive, so repartition first to spread large files across tasks.
    lines = (
        _extract_record_lines(uploads)
        .repartition("file_id", "line_no")
        .withColumn("fields", _fields(col("line")))
    )
    width_matches = size("fields") == col("width")
    positions = col("position_of")
    raw_values = {
        f"{name}_text": when(width_matches, get("fields", positions[name]))
        for name in SCORING_INPUT_SCHEMA.names
    }
    values = {
        field.name: _cast_field(col(f"{field.name}_text"), field.dataType)
        for field in SCORING_INPUT_SCHEMA
    }
    numeric_columns = [
        field.name
        for field in SCORING_INPUT_SCHEMA
        if field.dataType in _NUMBER_PATTERNS
    ]
    has_bad_number = reduce(
        operator.or_,
        ((col(f"{name}_text") != "") & isnull(name) for name in numeric_columns),
    )
    status = (
        when(~col("well_shaped"), "bad_shape")
        .when(has_bad_number, "bad_number")
        .otherwise("ok")
    )
    return (
        lines.select(
            "file_id",
            "line_no",
            "line",
            width_matches.alias("well_shaped"),
            *alias_columns(raw_values),
        )
        .withColumns(values)
        .withColumn("status", status)
        .select(
            "file_id",
            "line_no",
            "status",
            *values,
            when(col("status") != "ok", col("line")).alias("line"),
        )
    )


def _with_headers(uploads: DataFrame) -> DataFrame:
    first_line = regexp_replace(
        substring_index(coalesce("content", lit("")), "\n", 1), r"\r\z", ""
    )
    return (
        uploads.withColumn("header", first_line)
        .withColumn("header", _fields(col("header")))
        .withColumn(
            "missing_columns", array_except(lit(SCORING_INPUT_SCHEMA.names), "header")
        )
    )


def _extract_record_lines(uploads: DataFrame) -> DataFrame:
    """Explode accepted files into data lines, with the header's ``width`` and column indexes (``position_of``)."""
    positions = {
        name: (array_position("header", name) - 1).cast("int")
        for name in SCORING_INPUT_SCHEMA.names
    }
    return (
        _with_headers(uploads)
        .filter(size("missing_columns") == 0)
        .withColumns({"width": size("header"), "position_of": make_struct(**positions)})
        .select(
            "file_id",
            "width",
            "position_of",
            posexplode(split("content", r"\r?\n")).alias("line_no", "line"),
        )
        .withColumn("line_no", col("line_no").cast("long") + 1)
        .filter("line_no > 1 AND line != ''")
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields. Most lines have no quotes and use a plain comma split."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN)), unquote
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    if data_type in _NUMBER_PATTERNS:
        return when(
            raw_value.rlike(_NUMBER_PATTERNS[data_type]), raw_value.try_cast(data_type)
        )
    return when(raw_value != "", raw_value)
