"""Test the model queries on the sample tables for accuracy against the true effect and for column invariants."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import load, count_concordant_pairs, rank_correlation, run_sql
from tracklift.columns import (
    BOOKING_FEATURES,
    CATALOG_FEATURES,
    PRE_TREATMENT_FEATURES,
    SCORING_FEATURES,
)
from tracklift.queries import lift, ranking, scoring, get_sql_definition


def of(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def running(request, spark, sample_dir, in_background):
    def run_query(query) -> pd.DataFrame:
        return query(spark, sample_dir).toPandas()

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {query: in_background(run_query, query) for query in dict.fromkeys(selected)}


@pytest.fixture
def found(running, query) -> pd.DataFrame:
    return running[query].result()


@pytest.fixture(scope="module")
def campaigns(sample_dir) -> pd.DataFrame:
    return load(sample_dir, "campaigns").set_index("track_id")


@pytest.fixture
def known(found, campaigns) -> pd.DataFrame:
    """Return the campaign record for each result row, matched on ``track_id``."""
    return campaigns.reindex(found.track_id).set_index(found.index)


def assert_counterfactuals(treated_pred, control_pred, lifts, propensity):
    assert (
        (treated_pred >= 0).all()
        and (control_pred >= 0).all()
        and propensity.between(0, 1).all()
    )
    np.testing.assert_allclose(treated_pred - control_pred, lifts, atol=1e-9)


def assert_ranked(df: pd.DataFrame, rank_col: str, score_col: str, *tiebreakers: str):
    sorted_df = df.sort_values(
        [score_col, *tiebreakers], ascending=[False, *[True] * len(tiebreakers)]
    )
    assert sorted_df[rank_col].tolist() == list(range(1, len(df) + 1))


@of(ranking.end_to_end_promotion_job)
def test_queue_contains_high_lift_tracks(found, known, campaigns, sample_dir):
    catalog = load(sample_dir, "tracks").set_index("track_id").loc[found.track_id]

    assert len(found) == 500 and found.track_id.is_unique
    assert_ranked(found, "promotion_rank", "ranking_score", "track_id")
    assert found.genre.tolist() == catalog.genre.tolist()
    assert known.true_ite_streams.mean() > 1.7 * campaigns.true_ite_streams.mean()


@of(lift.t_learner_lift, lift.s_learner_lift, lift.x_learner_lift, lift.r_learner_lift)
def test_learners_recover_true_effect(found, known, campaigns):
    factual_pred = found.mu_1.where(known.t == 1, found.mu_0)

    assert sorted(found.track_id) == sorted(campaigns.index)
    assert (
        np.isfinite(found[["mu_0", "mu_1", "ite"]]).all(axis=None)
        and (found.mu_0 >= 0).all()
    )
    assert rank_correlation(found.ite, known.true_ite_streams) > 0.8
    assert (found.ite - known.true_ite_streams).abs().mean() < 45
    assert found.ite.mean() == pytest.approx(known.true_ite_streams.mean(), rel=0.15)
    assert rank_correlation(factual_pred, known.streams.where(known.t.notna())) > 0.95


@of(lift.x_learner_lift)
def test_x_learner_weights_arm_effects_by_propensity(found, known):
    np.testing.assert_allclose(
        found.ite, found.propensity * found.tau_1 + (1 - found.propensity) * found.tau_0
    )
    assert found.propensity.mean() == pytest.approx(known.t.mean(), abs=0.01)


@of(lift.r_learner_lift)
def test_r_learner_outputs_pseudo_outcomes_and_weights(found, known):
    t_resid = (known.t - found.propensity.clip(0.05, 0.95)).where(known.streams.notna())

    np.testing.assert_allclose(
        found.pseudo_effect,
        ((known.streams - found.outcome_pred) / t_resid).clip(-500, 500),
    )
    np.testing.assert_allclose(found.weight, t_resid**2)
    np.testing.assert_allclose(found.mu_1, (found.mu_0 + found.tau).clip(lower=0))


@of(lift.multi_outcome_lift)
def test_mean_lift_is_positive_for_every_outcome(found, known, campaigns):
    assert found.groupby("outcome").size().to_dict() == dict.fromkeys(
        lift.OUTCOMES, len(campaigns)
    )
    for outcome, group in found.groupby("outcome"):
        ground_truth = known.loc[group.index]
        assert group.ite.mean() > 0
        assert rank_correlation(group.ite, ground_truth.true_ite_streams) > 0.7
        assert (
            rank_correlation(
                group.mu_1.where(ground_truth.t == 1, group.mu_0), ground_truth[outcome]
            )
            > 0.8
        )


@of(lift.learner_comparison)
def test_comparison_metrics_match_row_level_predictions(found, known):
    errors = (
        (found.predicted_lift - known.true_ite_streams).abs().groupby(found.learner)
    )

    assert found.groupby("track_id").size().eq(4).all()
    np.testing.assert_allclose(found.tau_mae, errors.transform("mean"))
    np.testing.assert_allclose(
        found.mean_predicted_lift,
        found.groupby("learner").predicted_lift.transform("mean"),
    )
    assert set(found.learner[found.is_best]) == {errors.mean().idxmin()}
    assert errors.mean().max() < 50


@of(lift.uplift_training_job)
def test_catalog_predictions_cover_every_eligible_track(
    found, known, campaigns, sample_dir
):
    assert sorted(found.track_id) == sorted(
        campaigns.index.intersection(load(sample_dir, "tracks").track_id)
    )
    assert (found.predicted_lift_score - known.true_ite_streams).abs().mean() < 40
    np.testing.assert_allclose(
        found.treatment_outcome_pred - found.control_outcome_pred,
        found.predicted_lift_score,
    )


@of(lift.outcome_regressor)
def test_outcome_model_beats_mean_baseline_on_holdout(found):
    holdout = found[found.is_test]
    mean = found.streams[~found.is_test].mean()

    assert (holdout.predicted_streams - holdout.streams).abs().mean() < 0.4 * (
        mean - holdout.streams
    ).abs().mean()


@of(lift.feature_importance_top20)
def test_historical_streams_is_most_important_feature(found):
    assert len(found) == 20 and 0.9 < found.importance.sum() < 1 + 1e-9
    assert_ranked(found, "importance_rank", "importance", "feature")
    assert found.set_index("importance_rank").feature[1] == "historical_streams"


@of(lift.saved_model_explanation_job)
def test_outcome_models_rely_on_history_and_effect_model_on_catalog_features(found):
    submodels = dict(list(found.groupby("part")))

    assert submodels.keys() == {
        "treated_outcome",
        "control_outcome",
        "treated_effect",
        "control_effect",
    }
    for name, group in submodels.items():
        assert set(group.source_column) == set(PRE_TREATMENT_FEATURES.names)
        assert group.importance.min() >= 0 and group.importance.sum() == pytest.approx(
            1
        )
        assert_ranked(group, "importance_rank", "importance", "feature")
        if name.endswith("outcome"):
            assert group.importance[group.feature.str.startswith("hist")].sum() > 0.5
    treated_effect = submodels["treated_effect"]
    assert (
        treated_effect.importance[
            treated_effect.source_column.isin(CATALOG_FEATURES.names)
        ].sum()
        > 0.4
    )


@of(lift.feature_list_audit_job)
def test_campaign_time_features_leak_treatment(found, known):
    propensity_auc = {}
    for name, group in found.groupby("feature_list"):
        true_ite = known.true_ite_streams[group.index]
        propensity_auc[name] = np.divide(
            *count_concordant_pairs(group.propensity, group.t)
        )
        assert rank_correlation(group.predicted_lift, true_ite) > 0.6
        np.testing.assert_allclose(
            group.tau_mae, (group.predicted_lift - true_ite).abs().mean()
        )

    assert found.groupby("track_id").size().eq(2).all()
    assert propensity_auc["pre_campaign"] < 0.8 and propensity_auc["full"] > 0.9


@of(ranking.observed_lift_ranking_job)
def test_observed_lift_ranking_correlates_with_true_effect(found, known):
    imputed_lift = (known.saves - found.mu_0).where(
        known.t == 1, (found.mu_1 - known.saves).where(known.t == 0)
    )

    np.testing.assert_allclose(
        found.observed_lift, imputed_lift.fillna(found.mu_1 - found.mu_0)
    )
    assert (
        found.relevance.tolist()
        == (found.observed_lift > found.observed_lift.quantile(0.75)).tolist()
    )
    assert_ranked(found, "catalog_rank", "ranking_score", "track_id")
    assert (
        rank_correlation(
            found.ranking_score[found.is_test], known.true_ite_streams[found.is_test]
        )
        > 0.45
    )


@of(ranking.ranker_comparison)
def test_every_ranker_beats_predicted_lift_baseline(found):
    average_precision = found.set_index("ranker").average_precision

    assert found.track_count.nunique() == 1
    assert (
        average_precision.pop("predicted_lift") < average_precision.min()
        and len(average_precision) == 3
    )


@of(lift.prediction_attributions)
def test_attributions_and_base_value_sum_to_prediction(found, campaigns):
    tracks = found.groupby("track_id")

    assert len(found) == len(campaigns) * len(BOOKING_FEATURES.names)
    np.testing.assert_allclose(
        tracks.contribution.sum() + tracks.base_value.max(),
        tracks.prediction.max(),
        atol=1e-7,
    )


@of(
    ranking.pointwise_ranker,
    ranking.lambdamart_ranker,
    ranking.genre_grouped_ranker,
    ranking.ranking_training_job,
    ranking.observed_lift_ranking_job,
)
def test_rankers_order_holdout_tracks_by_relevance(found):
    holdout = found[found.is_test]
    groups = (
        [group for _, group in holdout.groupby("genre", dropna=False)]
        if "genre" in found
        else [holdout]
    )
    concordant, pairs = np.sum(
        [count_concordant_pairs(df.ranking_score, df.relevance) for df in groups],
        axis=0,
    )

    assert len(holdout) == math.ceil(len(found) / 4)
    assert found.relevance.mean() == pytest.approx(0.25, abs=0.005)
    assert np.isfinite(found.ranking_score).all()
    assert concordant / pairs > 0.75


@of(ranking.ranking_training_job)
def test_catalog_is_ranked_by_score(found):
    assert_ranked(found, "catalog_rank", "ranking_score", "track_id")


@of(ranking.genre_grouped_ranker)
def test_tracks_are_ranked_within_each_genre(found):
    for _, group in found.groupby("genre", dropna=False):
        assert_ranked(group, "genre_rank", "ranking_score", "track_id")


@of(
    scoring.observation_training_job,
    scoring.batch_score_job,
    scoring.stream_candidate_scoring,
)
def test_candidate_scores_correlate_with_true_effect(found, known):
    eval_df = found[found.is_test] if "is_test" in found else found

    assert_counterfactuals(*(found[name] for name in found.columns[-4:]))
    assert (
        rank_correlation(
            eval_df.incremental_lift, known.true_ite_streams[eval_df.index]
        )
        > 0.75
    )


@of(scoring.batch_score_job)
def test_candidate_scores_depend_only_on_features(found, sample_dir):
    candidates = load(sample_dir, "candidate_tracks").merge(
        found, on="candidate_id", how="outer", validate="1:1"
    )

    assert (
        candidates.groupby(list(SCORING_FEATURES.names), dropna=False)
        .incremental_lift.nunique()
        .eq(1)
        .all()
    )


@of(scoring.stream_candidate_scoring)
def test_stream_scores_only_valid_candidates(found, sample_dir):
    validation_df = run_sql(
        get_sql_definition("candidate_validation"), sample_dir
    ).to_pandas()

    assert sorted(found.candidate_id) == sorted(
        validation_df.candidate_id[validation_df.is_valid]
    )


@of(scoring.batch_rank_job)
def test_top_candidates_have_well_above_average_lift(found, known, campaigns):
    assert len(found) == 100
    assert_ranked(found, "rank", "incremental_lift", "track_id", "candidate_id")
    assert known.true_ite_streams.mean() > 1.7 * campaigns.true_ite_streams.mean()


@of(scoring.stream_score_requests, scoring.stream_rank_requests)
def test_responses_are_ranked_within_each_request(found, known):
    assert_counterfactuals(
        found.mu_1, found.mu_0, found.tau, found.promotion_propensity
    )
    assert rank_correlation(found.tau, known.true_ite_streams) > 0.6
    for _, response in found.groupby("request_id"):
        assert_ranked(response, "rank", "tau", "track_id", "entry_no")
