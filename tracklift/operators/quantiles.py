"""Exact and approximate quantiles for columns of any size.

Spark's built-in ``percentile`` collects every distinct value in one task. This module instead brackets each target
rank with a quantile sketch, locates the rank within the bracket with exact counts, and narrows the bracket until it
is small enough to sort. Each pass is an aggregation that shuffles no input rows and shrinks a bracket about 100x.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    percentile_approx,
    posexplode,
    sort_array,
    when,
)

from tracklift.functions.basics import (
    ColumnOrName,
    complex_literal,
    alias_columns,
    make_struct,
)
from tracklift.functions.numeric import nan_to_null

# Number of evenly spaced steps in the quantile grid. The sketch's rank error is a tenth of a step.
GRID_STEPS = 400
SKETCH_ACCURACY = 10 * GRID_STEPS

# Maximum number of values per bracket that a single task may collect and sort.
MAX_SORTED_VALUES = 100_000

# A single task merges all per-partition sketches, so cap the partition count regardless of input size.
MAX_SKETCHES = 8192

# Approximate quantiles have a relative rank error of at most 1 / APPROXIMATE_ACCURACY.
APPROXIMATE_ACCURACY = 10_000


@dataclass
class OrderStatistics:
    """A column's value count and selected values, keyed by zero-based ascending rank."""

    count: int
    at: dict[int, float] = field(default_factory=dict)


def compute_order_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    ranks_for_count: Callable[[int], Iterable[int]],
) -> dict[str, OrderStatistics]:
    """Return each column's exact values at the ranks given by ``ranks_for_count``, ignoring null and NaN."""
    values_df = _prepare_values(rows, columns)
    sketches = values_df.agg(
        *(
            make_struct(count=F.count(name), grid=_quantile_sketch(name)).alias(name)
            for name in columns
        )
    ).first()
    order_stats, brackets = {}, []
    for column, (count, grid) in zip(columns, sketches):
        order_stats[column] = OrderStatistics(count)
        if count:
            brackets += [
                _Bracket.from_grid(column, rank, grid, 0, count)
                for rank in set(ranks_for_count(count))
            ]
    while brackets:
        probes = values_df.agg(
            *(bracket.probe().alias(f"probe_{i}") for i, bracket in enumerate(brackets))
        ).first()
        probed_brackets, brackets = brackets, []
        for bracket, probe in zip(probed_brackets, probes):
            result = bracket.narrowed(probe)
            if isinstance(result, _Bracket):
                brackets.append(result)
            else:
                order_stats[bracket.column].at[bracket.rank] = result
    return order_stats


def compute_exact_quantiles(
    rows: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles per column with linear interpolation. Quantiles of a column with no values are None."""

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn((count - 1) * quantile)
            for quantile in shares
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(values: OrderStatistics, quantile: float) -> float | None:
        if not values.count:
            return None
        position = (values.count - 1) * quantile
        lower = values.at[math.floor(position)]
        upper = values.at[math.ceil(position)]
        return (
            lower
            if lower == upper or math.isinf(lower)
            else lower + (upper - lower) * (position % 1)
        )

    order_stats = compute_order_statistics(rows, columns, get_adjacent_ranks)
    return {
        column: [interpolate(order_stats[column], quantile) for quantile in shares]
        for column in columns
    }


def compute_approximate_quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles in a single pass.

    Returns ``column_name``, ``percentile``, the exact ``value_count`` and an ``estimate`` that occurs in the data.
    """
    probabilities = complex_literal(
        [percentile / 100 for percentile in percentiles], "array<double>"
    )

    def build_sketch(name: str) -> Column:
        return make_struct(
            value_count=F.count(name),
            estimates=percentile_approx(name, probabilities, APPROXIMATE_ACCURACY),
        )

    return (
        _prepare_values(rows, columns)
        .agg(*(build_sketch(name).alias(name) for name in columns))
        .unpivot([], None, "column_name", "sketch")
        .select(
            "*",
            posexplode(complex_literal(list(percentiles), "array<int>")).alias(
                "slot", "percentile"
            ),
        )
        .select(
            "column_name",
            "percentile",
            "sketch.value_count",
            get("sketch.estimates", "slot").alias("estimate"),
        )
    )


def _prepare_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(
        alias_columns({name: nan_to_null(name) for name in columns})
    ).coalesce(MAX_SKETCHES)


def _quantile_sketch(values: ColumnOrName) -> Column:
    grid = complex_literal(
        [step / GRID_STEPS for step in range(GRID_STEPS + 1)], "array<double>"
    )
    return percentile_approx(values, grid, SKETCH_ACCURACY)


@dataclass(frozen=True)
class _Bracket:
    """An interval ``[low, high]`` containing the value at ``rank``, with at most ``size`` values strictly inside."""

    column: str
    rank: int
    low: float
    high: float
    size: int

    @classmethod
    def from_grid(
        cls, column: str, rank: int, grid: Sequence[float], first_rank: int, count: int
    ) -> "_Bracket":
        """Build a bracket from ``grid``, a quantile sketch of the ``count`` values starting at ``first_rank``."""
        offset = rank - first_rank
        low_idx = max(GRID_STEPS * offset // count - 1, 0)
        high_idx = min(GRID_STEPS * (offset + 1) // count + 2, GRID_STEPS)
        return cls(
            column,
            rank,
            grid[low_idx],
            grid[high_idx],
            (high_idx - low_idx + 1) * count // GRID_STEPS,
        )

    def probe(self) -> Column:
        """Build an aggregate of cumulative counts at both bounds, plus the target value or a sketch of the interior."""
        value = col(self.column)
        interior_value = when((value > self.low) & (value < self.high), value)
        through_low = count_if(value <= self.low)
        if self.size <= MAX_SORTED_VALUES:
            content = get(
                sort_array(collect_list(interior_value)),
                (self.rank - through_low).try_cast("int"),
            )
        else:
            content = _quantile_sketch(interior_value)
        return make_struct(
            below_low=count_if(value < self.low),
            through_low=through_low,
            below_high=count_if(value < self.high),
            through_high=count_if(value <= self.high),
            content=content,
        )

    def narrowed(self, probe: Row) -> "float | _Bracket":
        """Return the target value if the ``probe`` result determines it, otherwise a narrower bracket."""
        if not probe.below_low <= self.rank < probe.through_high:
            raise RuntimeError(
                f"{self.column} changed between two passes; store the input first"
            )
        if self.rank < probe.through_low:
            return self.low
        if self.rank >= probe.below_high:
            return self.high
        if self.size <= MAX_SORTED_VALUES:
            return probe.content
        interior_count = probe.below_high - probe.through_low
        return self.from_grid(
            self.column, self.rank, probe.content, probe.through_low, interior_count
        )
