"""Test the metrics against naive reference implementations of their standard definitions."""

import numpy as np
import pytest

from tests.support import INF, NAN, assert_same_rows
from tracklift.operators import (
    curves,
    distributions,
    lift_metrics,
    ordering,
    ranking_metrics,
)
from tracklift.operators.queues import compute_business_impact, build_promotion_queue
from tracklift.operators.relevance import with_relevance

CAMPAIGN_SCHEMA = "track_id STRING, score DOUBLE, t BIGINT, streams BIGINT"


def difference_in_means(rows) -> float:
    treated, control = (
        [streams for _, _, t, streams in rows if t == arm] for arm in (1, 0)
    )
    return np.mean(treated) - np.mean(control) if treated and control else 0.0


def make_random_campaign(
    size: int, distinct_scores: int, treated_fraction: float
) -> list[tuple]:
    rng = np.random.default_rng(size)
    scores = rng.integers(distinct_scores, size=size)
    streams = rng.integers(99, size=size)
    is_treated = rng.random(size) < treated_fraction
    return [
        (f"T{i}", float(scores[i]), int(is_treated[i]), int(streams[i]))
        for i in range(size)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        make_random_campaign(300, 40, 0.3),
        make_random_campaign(60, 1, 0.5),
        make_random_campaign(30, 9, 0),
        make_random_campaign(1, 1, 1),
    ],
    ids=["ties", "all scores equal", "an empty arm", "one track"],
)
def test_scorecard_matches_brute_force(table, monkeypatch, rows):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 10)
    ranked = sorted(rows, key=lambda row: (-row[1], row[0]))
    n = len(rows)
    fractions = np.arange(1, n + 1) / n
    curve = np.array([k * difference_in_means(ranked[:k]) for k in range(1, n + 1)])
    area = np.trapezoid(curve, fractions)
    qini = area - np.trapezoid(curve[-1] * fractions, fractions)

    scorecard = lift_metrics.compute_scorecard(
        table(CAMPAIGN_SCHEMA, rows), "score"
    ).first()

    assert scorecard.asDict() == pytest.approx(
        {
            "row_count": n,
            "qini": qini,
            "auuc_normalized": qini / (abs(area - curve[-1] / 2 if area else 1) + 1e-8),
            "uplift_at_10pct": difference_in_means(ranked[: max(n // 10, 1)]),
            "uplift_at_20pct": difference_in_means(ranked[: max(n // 5, 1)]),
            "mean_predicted_lift": np.mean([row[1] for row in rows]),
        }
    )


def test_downsampled_curve_preserves_areas(table, monkeypatch):
    monkeypatch.setattr(curves, "CHART_POINTS", 7)
    curve = curves.compute_uplift_curve(
        table(CAMPAIGN_SCHEMA, make_random_campaign(100, 40, 0.3)), "score"
    )

    points = curves.downsample_curve(
        curve, ["cumulative_uplift"], terms=curves.AREA_TERMS
    )

    assert sorted(row.k for row in points.collect()) == [15, 29, 43, 58, 72, 86, 100]
    assert_same_rows(
        points.agg(*curves.curve_area_aggs()), curve.agg(*curves.curve_area_aggs())
    )


@pytest.mark.parametrize(
    ("predicted", "r2"), [([0.1, 0.1, 0.1], 1.0), ([0.1, 0.1, 0.2], 0.0)]
)
def test_r2_with_constant_ground_truth(table, predicted, r2):
    df = table(
        "score DOUBLE, truth DOUBLE",
        [(value, 0.1) for value in predicted] + [(9.0, NAN)],
    )

    assert (
        df.agg(*lift_metrics.effect_error_aggs("score", "truth")).first().tau_r2 == r2
    )


def test_ranking_metrics_match_manual_calculation(table):
    df = table(
        "track_id STRING, genre STRING, score DOUBLE, relevance INT",
        [
            ("a", "x", 4.0, 0),
            ("b", "x", 3.0, 1),
            ("c", "x", 3.0, 0),
            ("d", "x", NAN, 1),
            ("e", None, 1.0, 0),
        ],
    )

    actual = {
        row.genre: row[1:]
        for row in ranking_metrics.compute_ranking_metrics(
            df, "score", ["genre"], depth=3
        ).collect()
    }

    assert actual["x"] == pytest.approx(
        (4, 2, (1 / np.log2(3)) / (1 + 1 / np.log2(3)), (1 / 2 + 2 / 4) / 2, 1 / 3)
    )
    assert actual[None] == (1, 0, 0, 0, 0)


def test_graded_ndcg_matches_manual_calculation(table):
    df = table(
        "track_id STRING, score DOUBLE, grade INT",
        [("a", 3.0, 1), ("b", 2.0, 3), ("c", 1.0, 2)],
    )
    dcg, idcg = 1 + 7 / np.log2(3), 7 + 3 / np.log2(3)

    assert ranking_metrics.compute_graded_ndcg(
        df, "score", "grade", 2
    ).first() == pytest.approx((dcg, idcg, dcg / idcg))


def test_histogram_is_centred_on_constant_value(table):
    bins = distributions.compute_histogram(
        table("x DOUBLE", [(2.0,), (2.0,), (INF,), (NAN,)]), "x", bins=2
    )

    assert sorted(bins.collect()) == [(1, 1.5, 2.0, 0), (2, 2.0, 2.5, 2)]


def test_missing_columns_default_to_predicted_lift_and_zero_budget(table):
    df = table(
        "track_id STRING, predicted_lift_score DOUBLE",
        [(name, float(i)) for i, name in enumerate("abcde")],
    )

    assert [row.track_id for row in build_promotion_queue(df, 2).collect()] == [
        "e",
        "d",
    ]
    assert [
        row.track_id for row in with_relevance(df).filter("relevance = 1").collect()
    ] == ["e"]
    assert compute_business_impact(
        df, length=2, truth="predicted_lift_score"
    ).first() == pytest.approx((2, 7, 0.56, 0, 0))
