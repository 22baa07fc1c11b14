"""Test what the history and event aggregations shuffle, and that edge-case results match across shuffle strategies.

All test data is synthetic.
"""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, spark_partition_id

from tests.support import (
    NAN,
    assert_same_rows,
    get_physical_plan,
    get_shuffle_row_counts,
)
from tracklift.execution import get_shuffle_partitions
from tracklift.operators import events, features, history
from tracklift.queries.features import ranking_feature_matrix
from tracklift.sources.tables import read_tables

HISTORY_SCHEMA = """
    track_id STRING, month_index BIGINT, streams BIGINT, saves BIGINT, shares BIGINT, skips BIGINT,
    completion_rate DOUBLE"""


@pytest.fixture
def unmerged_partitions(spark) -> Iterator[None]:
    """Disable AQE coalescing, which would merge a small table into one partition and hide the row distribution."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_history(spark: SparkSession, row_count: int, track_id_expr: str) -> DataFrame:
    """Build history rows cycling through six months. ``track_id_expr`` is a SQL expression over row number ``id``."""
    count_exprs = (f"1L AS {name}" for name in history.COUNT_COLUMNS)
    return spark.range(0, row_count, 1, 4).selectExpr(
        f"CAST({track_id_expr} AS STRING) AS track_id",
        "id % 6 AS month_index",
        *count_exprs,
        "0.5D AS completion_rate",
    )


def test_trailing_features_use_one_shuffle_one_sort_and_no_hash_aggregate(spark):
    actual = history.compute_trailing_features(make_history(spark, 3000, "id DIV 6"))

    plan = get_physical_plan(actual)

    assert (plan.count("Sort ["), plan.count("HashAggregate")) == (1, 0)
    assert get_shuffle_row_counts(actual) == [3000]


@pytest.mark.parametrize("hot_id", ["'hit'", "NULL"])
def test_hot_key_rows_are_aggregated_before_shuffle(spark, hot_id):
    actual = history.compute_trailing_features(
        make_history(spark, 3000, f"IF(id < 600, {hot_id}, STRING(id DIV 6))")
    )

    assert sorted(get_shuffle_row_counts(actual)) == [6, 6, 2400]
    assert (
        actual.filter(
            f"track_id <=> {hot_id} AND month_index = 5 AND window_months = 6"
        )
        .first()
        .streams_sum
        == 600
    )


def test_history_with_many_rows_per_month_is_aggregated_before_shuffle(spark):
    actual = history.compute_trailing_features(make_history(spark, 12_000, "id DIV 30"))

    assert get_shuffle_row_counts(actual) == [2400, 2400]


@pytest.mark.parametrize("crowded", ["false", "true", "track_id IS NULL"])
def test_trailing_feature_edge_cases_are_independent_of_shuffle_strategy(
    table, monkeypatch, crowded
):
    monkeypatch.setattr(history, "_is_crowded", lambda _: expr(crowded))
    rows = [
        *[("a", 0, 4, 1, 0, 0, 0.5)] * 2,
        ("a", 0, None, None, 0, 0, NAN),
        ("a", 0, 1, 1, 0, 0, 0.2),
        ("a", 2, None, 2, 0, 0, None),
        ("a", 3, 7, 0, 0, 0, 1.0),
        ("a", None, 50, 5, 0, 0, 0.1),
        (None, 0, 2, 1, 0, 0, 0.25),
        (None, 1, 6, 1, 0, 0, 0.75),
        ("", 0, None, None, None, None, None),
    ]
    expected = [
        ("a", 0, 3, 9, 3, 3**0.5, 3, 0.4, 1.5),
        ("a", 2, 3, 9, 3, 3**0.5, 5, 0.4, 1.5),
        ("a", 3, 3, 7, 7, 0, 2, 1, 0),
        ("a", None, 3, 50, 50, 0, 5, 0.1, 0),
        (None, 0, 3, 2, 2, 0, 1, 0.25, 0),
        (None, 1, 3, 8, 4, 8**0.5, 2, 0.5, 4),
        ("", 0, 3, 0, 0, 0, 0, 0, 0),
    ]

    actual = history.compute_trailing_features(table(HISTORY_SCHEMA, rows), [3])

    assert_same_rows(actual, table(actual.schema.toDDL(), expected))
    assert history.compute_trailing_features(table(HISTORY_SCHEMA, [])).isEmpty()


def test_ranking_matrix_prunes_unused_history_columns_and_aggregates(spark, odd_dir):
    plan = get_physical_plan(ranking_feature_matrix(spark, odd_dir))

    assert sorted(re.findall(r"partial_(\w+)", plan)) == ["count", "sum", "sum"]
    assert "struct<track_id:string,streams:bigint,saves:bigint>" in plan
    assert f", {get_shuffle_partitions(spark)}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize(
    "kept", ["true", "false", "track_id > 'T30'", "streams IS NULL"]
)
def test_track_feature_edge_cases_match_full_history_summary(spark, odd_dir, kept):
    tracks, history_df = (
        df.union(df).withColumn("track_id", nullif("track_id", lit("T00")))
        for df in read_tables(spark, odd_dir, "tracks", "engagement_history")
    )

    actual = features.track_features(tracks, history_df.filter(kept))

    expected = history.with_history_features(
        tracks.join(
            history.summarize_history(history_df.filter(kept)), "track_id", "left"
        )
    )
    assert actual.count() == tracks.count()
    assert_same_rows(actual, expected.select(actual.columns))


@pytest.mark.usefixtures("unmerged_partitions")
def test_event_counts_shuffle_once_per_track_and_hot_key_is_spread_across_partitions(
    spark,
):
    events_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS event_id",
        "STRING(IF(id < 10000, 0, id % 200)) AS track_id",
        "'stream' AS event_type",
    )
    tracks = spark.range(200).selectExpr(
        "STRING(id) AS track_id", "'pop' AS genre", "1 AS t"
    )

    *_, agg_rows, event_rows = sorted(
        get_shuffle_row_counts(
            events.compute_rates_by_genre_and_arm(events_df, tracks, tracks)
        )
    )

    assert event_rows == 20_000
    assert 200 < agg_rows < 200 + get_shuffle_partitions(spark)
    partition_sizes = (
        events._deduplicate_known_events(events_df)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 5000


def test_hot_event_is_deduplicated_before_shuffle(spark):
    events_df = spark.range(0, 5000, 1, 4).selectExpr(
        "greatest(id, 1000) AS event_id", "'hit' AS track_id", "'stream' AS event_type"
    )

    assert sorted(
        get_shuffle_row_counts(events._deduplicate_known_events(events_df))
    ) == [1, 4000]


@pytest.mark.parametrize("flooding", ["false", "true", "event_id <=> 1"])
def test_event_rate_edge_cases_are_independent_of_shuffle_strategy(
    table, monkeypatch, flooding
):
    monkeypatch.setattr(events, "is_hot", lambda *_: expr(flooding))
    rows = [
        *[(1, "a", "stream")] * 3,
        (1, "a", "like"),
        (1, "b", "stream"),
        *[(None, "a", "save")] * 2,
        (2, "a", "share"),
        (3, "a", "STREAM"),
        (4, "a", None),
        (5, None, "stream"),
        (6, "unlisted", "stream"),
        (7, "", "skip"),
    ]
    events_df = table("event_id BIGINT, track_id STRING, event_type STRING", rows)
    tracks = table(
        "track_id STRING, genre STRING",
        [("a", "pop"), ("b", None), ("b", None), ("", ""), (None, "pop")],
    )
    campaigns = table("track_id STRING, t BIGINT", [("a", 1), ("a", 0), (None, 1)])

    rates = events.compute_rates_by_genre_and_arm(events_df, tracks, campaigns)

    expected = [
        *[
            ("pop", arm, 1, 1, 1, 1, 1, 0, 16, 1, 1, 0)
            for arm in ("treated", "control")
        ],
        (None, "unassigned", 2, 2, 0, 0, 0, 0, 2, 0, 0, 0),
        ("", "unassigned", 1, 0, 0, 0, 0, 1, 0, 0, 0, 0),
    ]
    assert_same_rows(rates, table(rates.schema.toDDL(), expected))
    assert events.compute_rates_by_genre_and_arm(
        events_df.limit(0), tracks, campaigns
    ).isEmpty()
