from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr, rand

from tests.made_up import make_confounded_campaign
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    load,
    get_max_codegen_method_size,
    get_physical_plan,
)
from tracklift.columns import PRE_TREATMENT_FEATURES, SCORING_FEATURES, FeatureSet
from tracklift.models import encoding
from tracklift.models.artifacts import MissingModelError
from tracklift.models.learners import LEARNERS, LiftModel, fit_learner, fit_learners
from tracklift.models.propensity import with_propensity
from tracklift.models.regressors import ModelSettings
from tracklift.models.scoring import score_records
from tracklift.models.tuning import LiftEstimator, LiftEvaluator
from tracklift.operators.features import build_training_view_from_raw
from tracklift.operators.requests import explode_requests, shortlist
from tracklift.queries.lift import propensity_model
from tracklift.sources.schemas import RAW_TABLES
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import read_table, read_tables

FEATURES = FeatureSet(("genre",), ("popularity", "age", "true_ite_streams"))
SMALL_SETTINGS = ModelSettings(trees=3, depth=2, min_leaf_rows=10)
LIFT_COLUMNS = ["track_id", "mu_0", "mu_1", "ite"]


@pytest.fixture(scope="module")
def campaign(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("campaign") / "rows.parquet"
    make_confounded_campaign().to_parquet(path)
    return spark.read.parquet(str(path))


@pytest.fixture(scope="module")
def models(campaign):
    return fit_learners(campaign, list(LEARNERS), FEATURES, settings=SMALL_SETTINGS)


@pytest.mark.parametrize("learner", LEARNERS)
def test_learners_recover_true_effect_under_confounding(campaign, models, learner):
    predictions = models[learner].transform(campaign).toPandas()
    naive_ate = (
        predictions.streams[predictions.t == 1].mean()
        - predictions.streams[predictions.t == 0].mean()
    )

    assert "true_ite_streams" not in models[learner].encoder.columns
    assert naive_ate > 2 * predictions.true_ite_streams.mean()
    assert predictions.ite.mean() == pytest.approx(
        predictions.true_ite_streams.mean(), rel=0.15
    )
    assert (predictions.ite - predictions.true_ite_streams).abs().mean() < 15
    np.testing.assert_allclose(
        predictions.mu_1 - predictions.mu_0, predictions.ite, atol=1e-9
    )


@pytest.mark.parametrize("learner", LEARNERS)
def test_edge_case_predictions_are_finite_and_clamping_bounds_them(
    table, models, learner
):
    df = table(
        "track_id STRING, genre STRING, popularity DOUBLE, age DOUBLE",
        [("a", None, None, None), ("b", "unseen", NAN, INF), ("c", "", 1e308, -1e308)],
    )

    base_model = models[learner]
    clamped_model = type(base_model)(
        replace(base_model.encoder, clamp=True), base_model.settings, base_model.parts
    )

    unclamped, clamped = (
        model.transform(df).toPandas().set_index("track_id")[LIFT_COLUMNS[1:]]
        for model in (base_model, clamped_model)
    )

    assert np.isfinite(unclamped).all(axis=None) and unclamped.mu_0["c"] > 1000
    assert (clamped.abs() < 1000).all(axis=None)
    assert unclamped.loc["a"].equals(unclamped.loc["b"])


def test_model_is_independent_of_row_order_and_partitioning(campaign, models):
    shuffled_df = campaign.orderBy(rand(1)).repartition(5)

    refitted = fit_learner(shuffled_df, "x_learner", FEATURES, settings=SMALL_SETTINGS)

    assert_same_rows(
        refitted.transform(campaign),
        models["x_learner"].transform(campaign),
        tolerance=0,
    )


def test_only_r_learner_effect_model_is_smaller_than_configured(campaign):
    settings = ModelSettings("boosted_trees", trees=2, depth=7, min_leaf_rows=1)

    fitted = fit_learners(campaign, list(LEARNERS), FEATURES, settings=settings)

    regressors = {
        name: regressor
        for model in fitted.values()
        for name, regressor in model.regressors.items()
    }
    depths = {
        name: [tree.depth for tree in regressor.stages[0].trees]
        for name, regressor in regressors.items()
    }
    assert depths == dict.fromkeys(regressors, [7, 7]) | {"residual_effect": [6]}
    assert len(depths) == 7


def test_high_cardinality_encoding_preserves_all_categories_and_rare_effects(
    spark, tmp_path
):
    df = spark.range(4_200 * 4 - 2).selectExpr(
        "string(id) AS track_id", "string(id DIV 4) AS genre", "id % 2 AS t"
    )
    df = df.withColumn("streams", expr("100 + t * IF(genre = '4199', 500, 10)"))

    fit_learner(
        df, "t_learner", FeatureSet(("genre",)), settings=ModelSettings("linear")
    ).save(spark, str(tmp_path))

    model = LiftModel.load(spark, str(tmp_path))
    lifts = model.transform(df).toPandas().groupby("genre").ite.mean()
    assert len(model.encoder.slots) == 4_200
    assert lifts.pop("4199") == pytest.approx(500, abs=1)
    np.testing.assert_allclose(lifts, 10, atol=1)


def test_fit_raises_when_categories_exceed_encoding_limit(campaign, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_INDICATORS", 2)

    with pytest.raises(ValueError, match="too many to encode"):
        fit_learner(campaign, "t_learner", FEATURES)


@pytest.mark.parametrize("guard", [None, "clamp_to_training", "mask_invalid"])
def test_saved_model_extrapolates_unless_clamping_or_masking_is_enabled(
    spark, table, campaign, tmp_path, guard
):
    df = campaign.withColumnRenamed("popularity", "danceability")
    features = FeatureSet(numeric=("danceability",))
    settings = ModelSettings("linear", **({guard: True} if guard else {}))
    fit_learner(df, "t_learner", features, settings=settings).save(spark, str(tmp_path))

    scored_df = score_records(
        LiftModel.load(spark, str(tmp_path)),
        table("track_id STRING, danceability INT", [("a", 2)]),
    )

    effective_value = {None: 2, "clamp_to_training": 1, "mask_invalid": 0.5}[guard]
    assert scored_df.first().mu_0 == pytest.approx(50 + 400 * effective_value, rel=0.05)


def test_t_learner_treated_prediction_ignores_control_outcomes(campaign, models):
    perturbed_df = campaign.withColumn(
        "streams", expr("IF(t = 0, streams * 3, streams)")
    )

    refitted = fit_learner(perturbed_df, "t_learner", FEATURES, settings=SMALL_SETTINGS)

    before, after = (
        model.transform(campaign).select("track_id", "mu_1")
        for model in (models["t_learner"], refitted)
    )
    assert_same_rows(after, before, tolerance=0)


def test_save_load_round_trip_preserves_predictions(spark, campaign, models, tmp_path):
    models["r_learner"].save(spark, str(tmp_path))

    loaded = LiftModel.load(spark, str(tmp_path))

    assert (loaded.learner, loaded.settings, loaded.encoder) == (
        "r_learner",
        SMALL_SETTINGS,
        models["r_learner"].encoder,
    )
    assert_same_rows(
        loaded.transform(campaign), models["r_learner"].transform(campaign), tolerance=0
    )


def test_load_raises_for_missing_or_partially_saved_model(spark, models, tmp_path):
    with pytest.raises(MissingModelError, match="No trained model"):
        LiftModel.load(spark, str(tmp_path))

    models["s_learner"].save(spark, str(tmp_path))
    models["t_learner"].parts["control"].stages[0].write().overwrite().save(
        str(tmp_path / "pooled" / "0")
    )

    with pytest.raises(MissingModelError, match="partly saved"):
        LiftModel.load(spark, str(tmp_path))


def test_training_rejects_small_arms_and_unknown_learners_or_estimators(campaign):
    nine_promoted_df = campaign.where("t = 0").union(
        campaign.where("t = 1").orderBy("track_id").limit(9)
    )

    with pytest.raises(ValueError, match="9 promoted"):
        fit_learner(nine_promoted_df, "t_learner", FEATURES)
    with pytest.raises(ValueError, match="Unknown learner 'z_learner'"):
        fit_learner(campaign, "z_learner", FEATURES)
    with pytest.raises(ValueError, match="Unknown base estimator 'crystal_ball'"):
        ModelSettings("crystal_ball")


def test_newly_fitted_model_scores_with_observed_metrics(campaign, models):
    observation = Observation()

    models["x_learner"].transform(campaign).observe(
        observation, count("ite").alias("scored")
    ).collect()

    assert observation.get == {"scored": 600}


def test_train_validation_split_selects_trees_for_step_function_effect(campaign):
    estimator = LiftEstimator(FEATURES, learner="t_learner")
    grid = (
        ParamGridBuilder()
        .addGrid(estimator.settings, [ModelSettings("linear"), SMALL_SETTINGS])
        .build()
    )
    search = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid, evaluator=LiftEvaluator("tau_mae")
    )

    search_result = search.setSeed(1).setParallelism(2).fit(campaign)

    assert (search_result.bestModel.learner, search_result.bestModel.settings) == (
        "t_learner",
        SMALL_SETTINGS,
    )
    assert search_result.validationMetrics[1] < search_result.validationMetrics[0]


def test_scoring_codegen_stays_below_jit_method_size_limit(spark, tiny_dir, model_path):
    view_df = materialize(
        build_training_view_from_raw(*read_tables(spark, tiny_dir, *RAW_TABLES))
    )
    catalog_df = (
        fit_learner(
            view_df, "x_learner", PRE_TREATMENT_FEATURES, settings=SMALL_SETTINGS
        )
        .transform(view_df)
        .select(LIFT_COLUMNS)
    )
    candidates_df = score_records(
        LiftModel.load(spark, model_path),
        read_table(spark, tiny_dir, "candidate_tracks"),
    )

    assert get_max_codegen_method_size(catalog_df) < 8000
    assert get_max_codegen_method_size(candidates_df) < 8000


def test_min_uplift_filter_does_not_recompute_predictions(spark, tiny_dir, model_path):
    entries_df = explode_requests(read_table(spark, tiny_dir, "score_requests"))
    scored_df = score_records(LiftModel.load(spark, model_path), entries_df)

    assert (
        get_physical_plan(shortlist(scored_df, "tau", ["entry_no"])).count(
            "array<float>"
        )
        == 1
    )


def test_category_values_are_not_interpreted_as_sql(table):
    # Synthetic genres that would cause syntax errors or variable substitution if interpolated into SQL.
    genres = ["${spark.app.name}", "'); --", "back\\slash", '"quoted"', "a=b", "民謡"]
    df = table("genre STRING", zip(genres))

    encoded = (
        encoding.VectorEncoder.fit(df, FeatureSet(("genre",))).transform(df).collect()
    )

    assert {row.genre: list(row[encoding.FEATURES_COLUMN]) for row in encoded} == {
        genre: [float(genre == other) for other in sorted(genres)] for genre in genres
    }


@pytest.mark.parametrize("dense_indicators", [3, 2], ids=["dense", "sparse"])
def test_vector_encoding_matches_expected_values(table, monkeypatch, dense_indicators):
    monkeypatch.setattr(encoding, "MAX_DENSE_INDICATORS", dense_indicators)
    df = table(
        "genre STRING, x DOUBLE",
        [("b", 1.0), ("b", 3.0), ("", NAN), ("", INF), ("rare", None), (None, None)],
    )
    encoder = encoding.VectorEncoder.fit(df, FeatureSet(("genre",), ("x",)))

    encoded_df = encoder.transform(
        table("genre STRING, x DOUBLE", [("b", 2.5), ("", 99.0), ("new", None)])
    )

    assert encoder.slots == ["x", "genre=", "genre=b", "genre=rare"]
    vectors = [
        list(row[encoding.FEATURES_COLUMN].toArray()) for row in encoded_df.collect()
    ]
    assert vectors == [[0.5, 0, 1, 0], [97, 1, 0, 0], [0, 0, 0, 0]]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_propensity_matches_newton_method_solution(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = load(data_dir, "campaign_observations").set_index("track_id")
    train_mask = pdf.promoted.isin([0, 1])
    numeric_pdf = pdf[list(SCORING_FEATURES.numeric)]
    scaled = (
        (numeric_pdf - numeric_pdf[train_mask].mean())
        / numeric_pdf[train_mask].std(ddof=0)
    ).fillna(0)
    design_matrix = np.column_stack(
        [
            np.ones(len(pdf)),
            scaled,
            pd.get_dummies(pdf[list(SCORING_FEATURES.categorical)]),
        ]
    )
    x = design_matrix[train_mask]
    y = pdf.promoted[train_mask].to_numpy()
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )

    actual = (
        propensity_model(spark, data_dir)
        .toPandas()
        .set_index("track_id")
        .promotion_propensity
    )

    np.testing.assert_allclose(
        actual[pdf.index], 1 / (1 + np.exp(-design_matrix @ weights)), atol=1e-6
    )


def test_propensity_is_null_when_an_arm_is_empty(campaign):
    propensity_df = with_propensity(campaign.where("t = 0"), FEATURES, "t")

    assert propensity_df.select("promotion_propensity").distinct().collect() == [
        (None,)
    ]
