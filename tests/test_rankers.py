from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit

from tests.support import assert_same_rows, count_concordant_pairs
from tracklift.models import rankers
from tracklift.models.rankers import Ranker, fit_ranker, fit_rankers
from tracklift.models.regressors import ModelSettings
from tracklift.plans.ranking_training import compare_rankers

SMALL_SETTINGS = ModelSettings("boosted_trees", trees=3, depth=2, min_leaf_rows=5)


@pytest.fixture(scope="module")
def tracks(table):
    """Relevance increases with lift within each genre, but the higher-lift genre has far fewer relevant tracks."""
    lifts = np.random.default_rng(4).random(400)
    rows = [
        (f"A{i}", "niche", lift, int(lift > 0.1)) for i, lift in enumerate(lifts[:200])
    ]
    rows += [
        (f"B{i}", None, 5 + lift, int(lift > 0.9)) for i, lift in enumerate(lifts[200:])
    ]
    rows += [("lonely", "solo", None, 0)]
    return table(
        "track_id STRING, genre STRING, predicted_lift_score DOUBLE, relevance INT",
        rows,
    )


@pytest.fixture(scope="module")
def fitted(tracks):
    return fit_rankers(tracks, rankers.RANKERS, SMALL_SETTINGS)


def concordant_pair_fraction(scored) -> float:
    concordant, pairs = count_concordant_pairs(scored.ranking_score, scored.relevance)
    return concordant / pairs


@pytest.mark.parametrize("kind", rankers.RANKERS)
def test_rankers_put_relevant_tracks_first(tracks, fitted, kind):
    scored = fitted[kind].transform(tracks)

    assert concordant_pair_fraction(scored.toPandas()) > 0.9
    assert_same_rows(scored.drop("ranking_score"), tracks)


def test_grouped_ranker_learns_only_from_within_group_pairs(tracks):
    linear_settings = replace(SMALL_SETTINGS, estimator="linear")

    grouped = (
        fit_ranker(tracks, "pairwise", linear_settings, by=["genre"])
        .transform(tracks)
        .toPandas()
    )
    pooled = (
        fit_ranker(tracks, "pairwise", linear_settings).transform(tracks).toPandas()
    )

    assert concordant_pair_fraction(grouped[grouped.genre == "niche"]) == 1
    assert concordant_pair_fraction(pooled[pooled.genre == "niche"]) == 0
    assert np.isfinite(grouped.ranking_score).all()


def test_gradient_shuffle_join_and_checkpointing_preserve_scores(
    tracks, fitted, monkeypatch
):
    monkeypatch.setattr(rankers, "MAX_BROADCAST_GRADIENTS", 0)
    monkeypatch.setattr(rankers, "TREES_PER_CHECKPOINT", 1)

    refitted = fit_ranker(tracks.repartition(3), "lambdamart", SMALL_SETTINGS)

    assert_same_rows(refitted.transform(tracks), fitted["lambdamart"].transform(tracks))


def test_intermediate_scores_match_partial_ensemble_and_are_unpersisted(
    spark, tracks, fitted, monkeypatch
):
    fit_step = rankers._PairwiseBooster._fit_step
    snapshots = []

    def fit_step_spy(self, stage, scored):
        snapshots.append(
            (scored, scored.selectExpr("track_id", "score AS ranking_score").toArrow())
        )
        return fit_step(self, stage, scored)

    monkeypatch.setattr(rankers._PairwiseBooster, "_fit_step", fit_step_spy)

    fit_ranker(
        tracks, "pairwise", replace(SMALL_SETTINGS, trees=SMALL_SETTINGS.trees + 1)
    )

    assert_same_rows(
        snapshots[-1][1],
        fitted["pairwise"].transform(tracks).select("track_id", "ranking_score"),
    )
    assert not any(scored.storageLevel.useMemory for scored, _ in snapshots)


def test_ranker_comparison_matches_brute_force_on_holdout(tracks):
    examples = tracks.withColumn("is_test", crc32("track_id") % 3 == 0)
    holdout = examples.where("is_test")
    refitted = fit_rankers(
        examples.where("NOT is_test"), rankers.RANKERS, SMALL_SETTINGS
    )
    scored_by_ranker = {
        name: ranker.transform(holdout) for name, ranker in refitted.items()
    }
    scored_by_ranker["predicted_lift"] = holdout.withColumn(
        "ranking_score", col("predicted_lift_score")
    )

    actual = {
        row.ranker: row[1:]
        for row in compare_rankers(examples, SMALL_SETTINGS).collect()
    }

    assert actual.keys() == scored_by_ranker.keys()
    for name, scored in scored_by_ranker.items():
        hits = (
            scored.toPandas()
            .sort_values(["ranking_score", "track_id"], ascending=[False, True])
            .relevance.values
        )
        discounts = 1 / np.log2(np.arange(2, 12))
        precisions = hits.cumsum() / np.arange(1, len(hits) + 1)
        expected_metrics = (
            hits[:10] @ discounts / discounts.sum(),
            precisions[hits == 1].mean(),
            hits[:10].mean(),
        )
        assert actual[name] == pytest.approx((len(hits), hits.sum(), *expected_metrics))


def test_save_load_round_trip_preserves_scores(spark, tracks, fitted, tmp_path):
    fitted["pairwise"].save(spark, str(tmp_path))

    assert_same_rows(
        Ranker.load(spark, str(tmp_path)).transform(tracks),
        fitted["pairwise"].transform(tracks),
        0,
    )


def test_scores_are_zero_without_training_pairs(tracks):
    ranker = fit_ranker(
        tracks.withColumn("relevance", lit(0)), "lambdamart", SMALL_SETTINGS
    )

    assert ranker.transform(tracks).select("ranking_score").distinct().collect() == [
        (0.0,)
    ]


def test_unknown_ranker_raises(tracks):
    with pytest.raises(ValueError, match="Unknown ranker 'listwise'"):
        fit_ranker(tracks, "listwise")
