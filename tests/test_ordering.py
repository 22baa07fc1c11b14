import bisect
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import INF, NAN, get_physical_plan
from tracklift.operators import ordering

SCHEMA = "track_id STRING, genre STRING, score DOUBLE, amount BIGINT"


def make_skewed_rows(count: int, genres: list) -> list[tuple]:
    """Generate skewed rows: about a third share one score and about half belong to the first genre."""
    rng = random.Random(1)
    scores = [5.0] * 6 + [0.0, -0.0, INF, -INF, NAN, None]
    return [
        (
            f"T{rng.random()}",
            rng.choice([genres[0], rng.choice(genres)]),
            rng.choice([*scores, *(rng.gauss(0, 9) for _ in range(6))]),
            rng.randint(-3, 9),
        )
        for _ in range(count)
    ]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row):
        is_missing = row[2] is None or math.isnan(row[2])
        return is_missing, 0 if is_missing else -row[2], row[0]

    return sorted(rows, key=sort_key)


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 20)


@pytest.mark.parametrize(
    ("by", "genres"),
    [
        ([], ["pop"]),
        (["genre"], ["pop", None, "", "Pop"]),
        (["genre"], [None, *map(str, range(300))]),
    ],
    ids=["one list", "few lists", "many lists"],
)
def test_running_totals_match_pandas_cumsum(table, small_slices, by, genres):
    rows = make_skewed_rows(900, genres)
    expected = pd.DataFrame(
        sort_rows(rows), columns=["track_id", "genre", "score", "amount"]
    ).set_index("track_id")
    amounts_by_genre = expected.groupby("genre", dropna=False).amount

    actual = (
        ordering.with_running_totals(table(SCHEMA, rows), "score", ["amount"], by)
        .toPandas()
        .set_index("track_id")
    )

    assert actual.k.to_dict() == (amounts_by_genre.cumcount() + 1).to_dict()
    assert actual.n.to_dict() == amounts_by_genre.transform("size").to_dict()
    assert actual.running_amount.to_dict() == amounts_by_genre.cumsum().to_dict()
    assert actual.total_amount.to_dict() == amounts_by_genre.transform("sum").to_dict()


def test_single_group_of_tied_scores_is_spread_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "CAST(id AS STRING) AS track_id", "'pop' AS genre", "1D AS score"
    )

    ranked = ordering.with_rank(df, "score", "rank", by=["genre"])
    by_partition = ranked.groupBy(spark_partition_id())
    partition_stats = by_partition.agg(
        F.count("*").alias("rows"), F.sum("rank").alias("ranks")
    ).collect()

    assert sum(stats.ranks for stats in partition_stats) == 400_000 * 400_001 // 2
    assert max(stats.rows for stats in partition_stats) < 400_000 * 0.17


def test_ranked_rows_are_written_in_order_after_a_single_shuffle(
    table, small_slices, tmp_path
):
    ranked = ordering.with_rank(
        table(SCHEMA, make_skewed_rows(900, ["pop"])), "score", "rank"
    )

    ranked.write.parquet(str(tmp_path / "ranked"))

    assert len(list((tmp_path / "ranked").glob("part-*"))) == 8
    assert pd.read_parquet(tmp_path / "ranked")["rank"].tolist() == list(range(1, 901))
    assert "rangepartitioning" not in get_physical_plan(ranked)


def test_large_input_uses_more_partitions_than_session_default(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", 100)
    df = spark.range(2050).selectExpr("CAST(id AS STRING) AS track_id", "-id AS score")

    ranked = (
        ordering.with_rank(df, "score", "rank")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )

    assert ranked.task.nunique() == 21
    assert (ranked["rank"] == 1 - ranked.score).all()


def test_range_boundaries_split_hot_value_evenly(spark):
    df = spark.range(64_000).selectExpr(
        "struct(IF(id % 3 = 0, 0, id) AS score, id) AS position"
    )

    bucketed = ordering.with_bucket(
        df, "position", ordering._sample_range_boundaries(df, "position"), "slice"
    )
    sizes = [row["count"] for row in bucketed.groupBy("slice").count().collect()]

    assert len(sizes) == 8
    assert max(sizes) < 1.25 * 64_000 / 8


@pytest.mark.parametrize("cut_count", [0, 1, 2, 7, 8, 5000])
def test_bucket_index_matches_bisect_right(table, cut_count):
    rng = random.Random(cut_count)
    boundaries = sorted(float(rng.randint(0, 60)) for _ in range(cut_count))
    values = [-INF, INF, *map(float, range(-1, 62))]

    actual = ordering.with_bucket(
        table("x DOUBLE", [(x,) for x in values]), "x", boundaries, "bucket"
    )

    assert dict(actual.collect()) == {
        x: bisect.bisect_right(boundaries, x) for x in values
    }


@pytest.mark.parametrize("gathered", [5, 100])
def test_top_n_ranks_missing_scores_last(table, monkeypatch, gathered):
    monkeypatch.setattr(ordering, "MAX_GATHERED_ROWS", gathered)
    rows = make_skewed_rows(40, ["pop"])

    actual = ordering.get_top_n(table(SCHEMA, rows), "score", 38, "rank").collect()

    assert [(row.rank, row.track_id) for row in actual] == [
        (k, row[0]) for k, row in enumerate(sort_rows(rows)[:38], 1)
    ]


@pytest.mark.parametrize("count", [3, 1001])
def test_top_n_per_group_handles_small_and_large_limits(table, count):
    rows = make_skewed_rows(1800, ["pop", None, "rock"])
    expected = {
        row[0]: rank
        for genre in ("pop", None, "rock")
        for rank, row in enumerate(
            [row for row in sort_rows(rows) if row[1] == genre][:count], 1
        )
    }

    actual = ordering.get_top_n_per_group(
        table(SCHEMA, rows), "score", count, "rank", ["genre"]
    )

    assert dict(actual.select("track_id", "rank").collect()) == expected


def test_top_n_applies_limit_before_shuffle(table):
    df = table(SCHEMA, make_skewed_rows(50, ["pop", "rock"]))

    assert "TakeOrderedAndProject" in get_physical_plan(
        ordering.get_top_n(df, "score", 5, "rank")
    )
    assert ", Partial" in get_physical_plan(
        ordering.get_top_n_per_group(df, "score", 5, "rank", ["genre"])
    )
