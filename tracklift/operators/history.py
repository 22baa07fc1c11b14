"""Per-track features from monthly engagement history.

Rows are first aggregated into a fixed-size *summary*. Partial aggregation runs before the shuffle, so tracks with
many rows do not cause skew, and summaries of different months or deliveries can be merged without the source rows.
All rows are counted, including duplicates; null and NaN values are ignored.

A summary holds counts, sums, the ``earliest`` and ``latest`` streams by month, and ``streams_spread``: the sum of
squared deviations from the mean (M2), which unlike a raw sum of squares is numerically stable for large counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    count_distinct,
    first,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tracklift.functions.basics import alias_columns, make_struct
from tracklift.functions.engagement import engagement_index
from tracklift.functions.numeric import (
    nan_to_null,
    coalesce_zero,
    integer_divide,
    total,
)
from tracklift.operators.hot_keys import is_hot

COUNT_COLUMNS = ("streams", "likes", "saves", "shares", "skips")

SUMMARY_SCHEMA = """
    history_rows BIGINT, streams_count BIGINT, streams_sum DOUBLE, saves_sum DOUBLE, shares_sum DOUBLE,
    skips_sum DOUBLE, completion_count BIGINT, completion_sum DOUBLE, streams_spread DOUBLE,
    earliest STRUCT<month_index: BIGINT, streams: BIGINT>, latest STRUCT<month_index: BIGINT, streams: BIGINT>"""

# Maps each feature table column to the summary statistic it holds.
HISTORY_FEATURES = {
    "hist_streams_sum_6m": "streams_sum",
    "hist_streams_mean_6m": "streams_mean",
    "hist_streams_std_6m": "streams_std",
    "hist_saves_sum_6m": "saves_sum",
    "hist_shares_sum_6m": "shares_sum",
    "hist_skips_sum_6m": "skips_sum",
    "hist_completion_mean_6m": "completion_mean",
    "stream_velocity_6m": "stream_velocity",
}

TRAILING_FEATURES = (
    "streams_sum",
    "streams_mean",
    "streams_std",
    "saves_sum",
    "completion_mean",
    "stream_velocity",
)

# Number of distinct values a 64-bit count can represent.
_COUNT_SPAN = 2**64

# When month and streams are packed into one long, streams uses this many low bits and month uses the rest.
_STREAM_BITS = 40

# Approximate size of one monthly summary, measured in history rows.
_ROWS_PER_SUMMARY = 2


def summarize_history(history_df: DataFrame, *, flat: bool = False) -> DataFrame:
    """Aggregate history into one ``summary`` struct per track. ``history_df`` may be a streaming DataFrame.

    With ``flat``, return the fields as top-level columns instead. Spark can prune unused columns, whereas it
    computes and shuffles every field of a struct.

    Month and streams are packed losslessly into one number for comparison. This allows hash aggregation, whereas
    comparing structs would force sort aggregation. The packed value is a long when both fit. Only the remaining rows
    fall back to a decimal, which is many times slower to encode and decode.
    """
    month = col("month_index").cast("long")
    streams = col("streams")
    month_limit = 2 ** (63 - _STREAM_BITS)
    fits_in_long = month.between(-month_limit, month_limit - 1) & streams.between(
        0, 2**_STREAM_BITS - 1
    )
    packed_long = when(
        fits_in_long, shiftleft(month, _STREAM_BITS).bitwiseOR(streams.cast("long"))
    )
    packed_decimal = when(
        ~fits_in_long,
        F.expr(f"month_index * {_COUNT_SPAN}BD + streams + {_COUNT_SPAN // 2}BD"),
    )
    fields = {
        **_additive_aggs(),
        "earliest": least(
            _decode_long_point(F.min(packed_long)),
            _decode_decimal_point(F.min(packed_decimal)),
        ),
        "latest": greatest(
            _decode_long_point(F.max(packed_long)),
            _decode_decimal_point(F.max(packed_decimal)),
        ),
    }
    aggregates = fields if flat else {"summary": make_struct(**fields)}
    return history_df.groupBy("track_id").agg(*alias_columns(aggregates))


def merge_summaries(old: Column, new: Column) -> Column:
    """Merge two summaries into one that covers the rows of both. ``old`` may be null."""
    added = make_struct(
        **{name: coalesce_zero(old[name]) + new[name] for name in _additive_aggs()},
        earliest=least(old["earliest"], new["earliest"]),
        latest=greatest(old["latest"], new["latest"]),
    )
    return _add_between_group_variance(added, [old, new])


def with_history_features(summaries_df: DataFrame, *, flat: bool = False) -> DataFrame:
    """Add feature columns derived from ``summary``. Undefined features, e.g. for a null summary, default to 0.

    Set ``flat`` if the summary fields are top-level columns, as in ``summarize_history``.
    """
    stats = _summary_feature_exprs(summaries_df if flat else col("summary"))
    return summaries_df.withColumns(
        {feature: stats[stat_name] for feature, stat_name in HISTORY_FEATURES.items()}
    )


def compute_trailing_features(
    history_df: DataFrame, window_months: Sequence[int] = (3, 6)
) -> DataFrame:
    """Compute point-in-time features over trailing windows for each track and month, excluding later months.

    Rows are aggregated by track and month first, so the windows run over monthly summaries rather than raw rows.
    This call eagerly scans the keys of ``history_df`` once to choose a shuffle strategy for each track.
    """
    track_window = Window.partitionBy("track_id").orderBy("month_index")
    month_stats = struct("month_index", "streams_count", "streams_sum")
    lag_exprs = {
        f"back_{offset}": lag(month_stats, offset).over(track_window)
        for offset in range(max(window_months))
    }
    window_sums = {
        f"last_{months}": _sum_summaries_over_window(
            track_window.rangeBetween(1 - months, 0)
        )
        for months in window_months
    }

    def build_features(months: int) -> Column:
        lag_cols = [col(f"back_{offset}") for offset in range(months)]
        lags_in_window = [
            when(col("month_index") - lag_col["month_index"] < months, lag_col)
            for lag_col in lag_cols
        ]
        stats = _summary_feature_exprs(
            _add_between_group_variance(col(f"last_{months}"), lags_in_window)
        )
        return make_struct(**{name: stats[name] for name in TRAILING_FEATURES}).alias(
            str(months)
        )

    regular_df, crowded_df = (
        monthly_df.withColumns(lag_exprs | window_sums)
        for monthly_df in _build_monthly_summaries(history_df)
    )
    return (
        regular_df.unionByName(crowded_df)
        .select("track_id", "month_index", *map(build_features, window_months))
        .unpivot(["track_id", "month_index"], None, "window_months", "features")
        .select(
            "track_id", "month_index", col("window_months").cast("int"), "features.*"
        )
    )


def compute_monthly_totals(history_df: DataFrame) -> DataFrame:
    """Sum each count column by track and month, including duplicate and supplemental rows."""
    return history_df.groupBy("track_id", "month").agg(
        *(total(name).alias(name) for name in COUNT_COLUMNS)
    )


def compute_monthly_engagement(history_df: DataFrame) -> DataFrame:
    """Return the result of ``compute_monthly_totals`` with an ``engagement_index`` column."""
    return compute_monthly_totals(history_df).withColumn(
        "engagement_index", engagement_index()
    )


def compute_lookback_totals(tracks: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute the ``historical_`` metrics used to book a new campaign, for catalogued tracks that have history."""
    totals_df = history_df.groupBy("track_id").agg(
        count("*").alias("history_rows"),
        *(total(name).alias(f"historical_{name}") for name in COUNT_COLUMNS),
        avg(nan_to_null("completion_rate")).alias("avg_completion_rate"),
    )
    return tracks.select("track_id", "genre", "artist_tier").join(totals_df, "track_id")


def compute_monthly_control_totals(history_df: DataFrame) -> DataFrame:
    """Compute monthly row counts, distinct track counts and sums to reconcile stored history with its deliveries."""
    return history_df.groupBy("month").agg(
        count("*").alias("row_count"),
        count_distinct("track_id").alias("track_count"),
        *(total(name).alias(name) for name in COUNT_COLUMNS),
    )


def _additive_aggs() -> dict[str, Column]:
    """Return aggregate expressions for the summary fields that merge by addition."""
    completion = nan_to_null("completion_rate")
    return {
        "history_rows": count("*"),
        "streams_count": count("streams"),
        **{
            f"{name}_sum": total(col(name).cast("double"))
            for name in ("streams", "saves", "shares", "skips")
        },
        "completion_count": count(completion),
        "completion_sum": total(completion),
        "streams_spread": coalesce_zero(var_pop("streams") * count("streams")),
    }


def _decode_long_point(packed: Column) -> Column:
    month = shiftright(packed, _STREAM_BITS)
    streams = packed.bitwiseAND(2**_STREAM_BITS - 1)
    return when(packed.isNotNull(), make_struct(month_index=month, streams=streams))


def _decode_decimal_point(packed: Column) -> Column:
    span = F.expr(f"{_COUNT_SPAN}BD")
    offset = pmod(packed, span)
    streams = (offset - F.expr(f"{_COUNT_SPAN // 2}BD")).cast("long")
    return when(
        packed.isNotNull(),
        make_struct(month_index=integer_divide(packed - offset, span), streams=streams),
    )


def _build_monthly_summaries(history_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate by track and month, returning separate DataFrames for regular and crowded (high-volume) tracks.

    A regular track's raw rows are smaller than their summaries, so they are shuffled unaggregated. Partitioning them
    by track alone avoids a second shuffle for window functions. Crowded tracks are pre-aggregated before any shuffle.
    """
    additive_aggs = _additive_aggs()
    is_crowded = _is_crowded(history_df)

    def aggregate_by_month(
        df: DataFrame, min_streams: Column, max_streams: Column
    ) -> DataFrame:
        return df.groupBy("track_id", "month_index").agg(
            *alias_columns(additive_aggs | {"fewest": min_streams, "most": max_streams})
        )

    # Comparing structs forces sort aggregation, which shares the sort the windows need and avoids extra hash tables.
    streams_struct = when(isnotnull("streams"), struct("streams"))
    return (
        aggregate_by_month(
            history_df.filter(~is_crowded).repartition("track_id"),
            F.min(streams_struct)["streams"],
            F.max(streams_struct)["streams"],
        ),
        aggregate_by_month(
            history_df.filter(is_crowded), F.min("streams"), F.max("streams")
        ),
    )


def _is_crowded(history_df: DataFrame) -> Column:
    """Return a predicate matching hot tracks, or all rows if the average track and month has several rows."""
    summary_count = approx_count_distinct(xxhash64("track_id", "month_index"))
    return is_hot(
        history_df, "track_id", all_if=count("*") > _ROWS_PER_SUMMARY * summary_count
    )


def _sum_summaries_over_window(window: WindowSpec) -> Column:
    """Sum the monthly summaries over ``window``."""
    return make_struct(
        **{name: F.sum(name).over(window) for name in _additive_aggs()},
        earliest=make_struct(streams=first("fewest", ignorenulls=True).over(window)),
        latest=make_struct(streams=last("most", ignorenulls=True).over(window)),
    )


def _add_between_group_variance(added: Column, partials: Sequence[Column]) -> Column:
    """Add the between-group sum of squares to ``streams_spread`` in ``added``, the sum of the ``partials`` summaries."""
    between_group_terms = (
        coalesce_zero(
            partial["streams_count"]
            * F.pow(_mean_streams(partial) - _mean_streams(added), 2)
        )
        for partial in partials
    )
    return added.withField(
        "streams_spread", sum(between_group_terms, added["streams_spread"])
    )


def _mean_streams(summary: Column | DataFrame) -> Column:
    return try_divide(summary["streams_sum"], summary["streams_count"])


def _summary_feature_exprs(summary: Column | DataFrame) -> dict[str, Column]:
    n_minus_one = greatest(summary["streams_count"] - 1, lit(1))
    stats = {
        **{
            name: summary[name]
            for name in ("streams_sum", "saves_sum", "shares_sum", "skips_sum")
        },
        "streams_mean": _mean_streams(summary),
        "streams_std": sqrt(summary["streams_spread"] / n_minus_one),
        "completion_mean": try_divide(
            summary["completion_sum"], summary["completion_count"]
        ),
        "stream_velocity": (
            summary["latest"]["streams"].cast("double") - summary["earliest"]["streams"]
        )
        / n_minus_one,
    }
    return {name: coalesce_zero(expr) for name, expr in stats.items()}
