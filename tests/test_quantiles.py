import math

import numpy as np
import pandas as pd
import pytest

from tests.support import INF, NAN, load
from tracklift.operators import quantiles
from tracklift.operators.events import estimate_monthly_listeners
from tracklift.operators.splits import with_test_flag
from tracklift.queries import campaigns, evaluation, history

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize(
    "sorted_values",
    [quantiles.MAX_SORTED_VALUES, 3],
    ids=["one bracket", "narrowed brackets"],
)
def test_exact_quantiles_match_numpy(spark, monkeypatch, sorted_values):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", sorted_values)
    rng = np.random.default_rng(5)
    values = pd.DataFrame(
        {
            "heavy_tail": rng.lognormal(0, 6, 30_002),
            "hot_value": np.where(
                rng.random(30_002) < 0.4, 0.1, rng.normal(size=30_002)
            ),
            "mostly missing": np.where(
                rng.random(30_002) < 0.999, NAN, rng.random(30_002)
            ),
        }
    )

    actual = quantiles.compute_exact_quantiles(
        spark.createDataFrame(values), list(values), PROBABILITIES
    )

    for column in values:
        assert actual[column] == pytest.approx(
            np.nanquantile(values[column], PROBABILITIES), rel=1e-12
        )


def test_exact_quantiles_handle_missing_single_and_infinite_values(table):
    df = table(
        "none DOUBLE, one BIGINT, edge DOUBLE",
        [(None, 4, -INF), (NAN, None, 1.0), (None, None, INF)],
    )

    actual = quantiles.compute_exact_quantiles(
        df, ["none", "one", "edge"], [0.25, 0.5, 0.75]
    )

    assert actual == {"none": [None] * 3, "one": [4.0] * 3, "edge": [-INF, 1.0, INF]}


@pytest.mark.parametrize("size", [0, 1, 5, 103])
def test_split_has_exact_holdout_size(table, size):
    df = table("track_id STRING", [(f"T{i}",) for i in range(size)])

    assert with_test_flag(df, 0.25).where("is_test").count() == math.ceil(size / 4)


def test_split_depends_only_on_keys_and_seed(table):
    rows = [(f"T{i}", [0, 0, 0, 1, None, 2][i % 6]) for i in range(210)]

    def get_holdout(rows, seed):
        split = with_test_flag(
            table("track_id STRING, t BIGINT", rows).repartition(seed),
            0.2,
            "t",
            seed=seed,
        )
        return set(split.where("is_test").select("track_id", "t").collect())

    holdout = get_holdout(rows, 4)

    assert sorted(row.t for row in holdout) == [0] * 21 + [1] * 7
    assert holdout == get_holdout(rows[::-1], 4)
    assert holdout != get_holdout(rows, 5)


def test_split_rejects_duplicate_keys(table):
    with pytest.raises(ValueError, match="not unique"):
        with_test_flag(table("track_id STRING", [("same",)] * 8), 0.25)


def test_holdout_splits_have_exact_size_and_are_spread_across_ids(spark, sample_dir):
    stratified = (
        campaigns.stratified_holdout_split(spark, sample_dir)
        .toPandas()
        .sort_values("track_id")
    )
    unstratified = (
        campaigns.ranking_holdout_split(spark, sample_dir)
        .toPandas()
        .sort_values("track_id")
    )

    for _, arm in stratified.groupby("t"):
        assert abs(arm.is_test.sum() - len(arm) / 5) < 1
    assert unstratified.is_test.sum() == math.ceil(len(unstratified) / 4)
    assert stratified.is_test[: len(stratified) // 2].mean() == pytest.approx(
        0.2, abs=0.05
    )
    assert unstratified.is_test[: len(unstratified) // 2].mean() == pytest.approx(
        0.25, abs=0.05
    )


def test_high_cardinality_listener_estimate_ignores_order_and_duplicates(spark):
    events = spark.range(50_000, numPartitions=1).selectExpr(
        "'viral' AS track_id",
        "id AS listener_id",
        "'stream' AS event_type",
        "TIMESTAMP_NTZ '2026-07-01' AS event_ts",
    )
    variants = [
        events,
        events.sortWithinPartitions("listener_id", ascending=False),
        events.union(events),
    ]

    (listeners,) = {estimate_monthly_listeners(df).first().listeners for df in variants}

    assert listeners == pytest.approx(50_000, rel=0.03)


def assert_near_rank(values: pd.Series, estimate: float, probability: float):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
class TestSketches:
    @pytest.fixture
    def data_dir(self, request, folder):
        return request.getfixturevalue(folder)

    def test_quartiles_are_within_rank_error_bound(self, spark, data_dir):
        source = load(data_dir, "campaigns")

        actual = campaigns.approx_campaign_quantiles(spark, data_dir).collect()

        assert len(actual) == 15
        for row in actual:
            values = source[row.column_name].dropna()
            assert row.value_count == len(values)
            assert (row.estimate is None) == values.empty
            assert_near_rank(values, row.estimate, row.percentile / 100)

    def test_relevance_labels_match_threshold(self, spark, data_dir):
        actual = campaigns.approx_relevance_labels(spark, data_dir).toPandas()

        assert_near_rank(actual.target.dropna(), actual.threshold.max(), 0.75)
        assert (actual.relevance == (actual.target > actual.threshold)).all()

    def test_uplift_curve_is_exact_at_cutoffs(self, spark, data_dir):
        df = load(data_dir, "campaigns").merge(load(data_dir, "prior_lift_scores"))
        df = df[df.t.isin([0, 1])].dropna(subset=["streams", "predicted_lift_score"])

        actual = (
            evaluation.approx_uplift_curve(spark, data_dir)
            .orderBy("top_percent")
            .collect()
        )

        assert [point.top_percent for point in actual] == (
            list(range(1, 101)) if len(df) else []
        )
        for point in actual:
            targeted = df[df.predicted_lift_score >= point.min_score]
            uplift = (
                targeted.streams[targeted.t == 1].mean()
                - targeted.streams[targeted.t == 0].mean()
            )
            assert_near_rank(
                -df.predicted_lift_score, -point.min_score, point.top_percent / 100
            )
            assert (point.row_count, point.targeted) == (len(df), len(targeted))
            assert point.cumulative_uplift == pytest.approx(
                len(targeted) * np.nan_to_num(uplift)
            )
            assert point.top_percent < 100 or point.targeted == len(df)

    def test_listener_estimates_are_within_five_percent(self, spark, data_dir):
        events = load(data_dir, "listening_events").dropna(
            subset=["track_id", "listener_id", "event_ts"]
        )
        streams = events[events.event_type == "stream"]
        expected = streams.groupby(
            ["track_id", streams.event_ts.dt.strftime("%Y-%m")]
        ).listener_id.nunique()

        actual = history.approx_monthly_listeners(spark, data_dir).collect()

        assert {
            (row.track_id, row.month): row.listeners for row in actual
        } == pytest.approx(dict(expected), rel=0.05)
