"""Numeric expressions that handle missing values and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, exp, expr, lit, nanvl, when

from tracklift.functions.basics import ColumnOrName, as_column

# The sigmoid effectively saturates at 0 or 1 beyond this logit magnitude.
LOGIT_LIMIT = 20.0


def nan_to_null(column: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null, since NaN sorts above all numbers and propagates through sums."""
    return nanvl(column, expr("CAST(NULL AS DOUBLE)"))


def finite_or_default(column: ColumnOrName, default: float | None = None) -> Column:
    """Cast to double and replace null, NaN and infinite values with ``default``."""
    value = as_column(column).cast("double")
    return when(F.abs(value) < math.inf, value).otherwise(default)


def coalesce_zero(column: ColumnOrName) -> Column:
    return coalesce(column, lit(0))


def total(column: ColumnOrName) -> Column:
    """Sum ``column``, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(column))


def has_variation(column: ColumnOrName) -> Column:
    """Check whether a group's values differ. Avoids stddev, which rounding can make nonzero for equal values."""
    return F.min(column) < F.max(column)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without the precision loss of casting to double."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``numerator / divisor``, or 0 if the divisor is 0 or null. Otherwise a null numerator yields null."""
    divisor = as_column(divisor)
    return when(divisor != 0, as_column(numerator) / divisor).otherwise(0.0)


def clip(column: ColumnOrName, low: float, high: float) -> Column:
    """Clip ``column`` to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    column = as_column(column)
    return when(column < low, low).when(column > high, high).otherwise(column)


def clip_negative(column: ColumnOrName) -> Column:
    """Replace negative values with 0, preserving nulls."""
    column = as_column(column)
    return when(column < 0, 0.0).otherwise(column)


def sigmoid(logit: ColumnOrName) -> Column:
    """Convert a logit to a probability, returning null for null or NaN."""
    return 1 / (1 + exp(-clip(nan_to_null(logit), -LOGIT_LIMIT, LOGIT_LIMIT)))
