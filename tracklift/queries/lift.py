"""Queries that train and explain lift models on campaign data."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.columns import (
    BOOKING_FEATURES,
    CAMPAIGN_LABELS,
    OBSERVATION_LABELS,
    PRE_TREATMENT_FEATURES,
    SCORING_FEATURES,
    FeatureSet,
)
from tracklift.functions.numeric import clip_negative
from tracklift.models import explain
from tracklift.models.learners import fit_learner, with_r_learner_targets
from tracklift.models.outcome import OutcomeModel
from tracklift.models.propensity import with_propensity
from tracklift.models.regressors import TREES_ONLY_SETTINGS, ModelSettings
from tracklift.models.segment_means import compute_segment_mean_lifts
from tracklift.operators.approaches import with_approach_scores
from tracklift.operators.features import build_training_view_from_raw
from tracklift.plans import lift_training
from tracklift.plans.evaluation import write_evaluation
from tracklift.plans.explanation import IMPORTANCE_TABLE, write_feature_importance
from tracklift.sources.schemas import RAW_TABLES
from tracklift.sources.scratch import materialize, new_run_folder
from tracklift.sources.tables import read_table, read_tables, get_table_path

OUTCOMES = ("streams", "likes", "saves", "shares")


def t_learner_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's lift with separate outcome models for treatment and control.

    This is the simplest learner. The two models' errors compound in their difference, especially when the treated arm
    is small.
    """
    return _fit_and_predict_lift(spark, data_dir, "t_learner").select(
        "track_id", "mu_0", "mu_1", "ite"
    )


def s_learner_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's lift with a single outcome model that uses the treatment as a feature.

    Pools data across both arms, at the risk of underestimating a small effect.
    """
    return _fit_and_predict_lift(spark, data_dir, "s_learner").select(
        "track_id", "mu_0", "mu_1", "ite"
    )


def x_learner_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's lift from propensity-weighted imputed effects, including intermediate outputs.

    This is the default learner. It uses the large control arm to estimate each treated track's counterfactual outcome.
    """
    predictions = _fit_and_predict_lift(spark, data_dir, "x_learner")
    return predictions.select(
        "track_id", "mu_0", "tau_0", "tau_1", "propensity", "ite", "mu_1"
    )


def r_learner_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's lift from outcome and treatment residuals, including intermediate outputs.

    Tracks with the largest treatment residuals get the most weight. The target and weight are null for rows excluded
    from training.
    """
    return with_r_learner_targets(
        _fit_and_predict_lift(spark, data_dir, "r_learner")
    ).select(
        "track_id",
        "outcome_pred",
        "propensity",
        "pseudo_effect",
        "weight",
        "tau",
        "mu_0",
        "mu_1",
        "ite",
    )


def segment_mean_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute T-, X- and R-learner baselines from genre and tier means.

    These are easy to verify manually, and a trained model must outperform them to justify its cost.
    """
    return compute_segment_mean_lifts(read_table(spark, data_dir, "campaigns"))


def multi_outcome_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's lift in streams, likes, saves and shares.

    Fits a separate X-learner per outcome, since a promotion may increase streams without increasing other engagement.
    """
    return lift_training.estimate_lift_per_outcome(
        read_table(spark, data_dir, "campaigns"), OUTCOMES
    )


def learner_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four learners' predictions and errors on the same holdout set.

    Used to select the primary learner: ``is_best`` flags the one closest to the true effect. The full scorecards are
    written as JSON.
    """
    return lift_training.compare_learners(
        read_table(spark, data_dir, "campaigns"), new_run_folder(spark, "learners")
    )


def uplift_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the catalog's lift models, and return the X-learner's prediction for every track.

    The T-, S- and X-learners are trained on 80% of each arm, using only pre-treatment features.
    """
    training_view = _materialize_training_view(spark, data_dir)
    return lift_training.train_catalog_models(
        training_view, new_run_folder(spark, "uplift")
    ).predictions


def propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the propensity score of each observation.

    Fits a ridge logistic regression to convergence. Scores near 0 or 1 indicate poor overlap, where lift estimates are
    unreliable.
    """
    observations = read_table(spark, data_dir, "campaign_observations")
    propensity_df = with_propensity(
        observations, SCORING_FEATURES, OBSERVATION_LABELS.treatment
    )
    return propensity_df.select("track_id", "promotion_propensity")


def outcome_regressor(
    spark: SparkSession, data_dir: str, settings: ModelSettings = TREES_ONLY_SETTINGS
) -> DataFrame:
    """Predict campaign streams from the treatment and booking features, holding out 20% of each arm.

    Validates the boosted trees that the learners use as base models: holdout errors show whether ``settings`` provide
    enough model capacity.
    """
    split_df = lift_training.assign_holdout_split(
        read_table(spark, data_dir, "campaigns"), CAMPAIGN_LABELS, settings.seed
    )
    features = FeatureSet(
        BOOKING_FEATURES.categorical, ("t", *BOOKING_FEATURES.numeric)
    )
    predictions = OutcomeModel.fit(
        split_df.filter("NOT is_test"), features, "streams", settings
    ).predict(split_df, "estimate")
    return predictions.select(
        "track_id",
        "streams",
        "is_test",
        clip_negative("estimate").alias("predicted_streams"),
    )


def feature_importance_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features of the treated arm's outcome model.

    Importance is a feature's share of the total split gain (reduction in squared error). An unexpected feature near the
    top often indicates leakage.
    """
    model = _fit_promoted_arm_model(read_table(spark, data_dir, "campaigns"))
    output_dir = new_run_folder(spark, "importance")
    importance = write_feature_importance(
        spark, model.encoder, {"treated": model.regressor}, output_dir
    )
    return importance.filter("importance_rank <= 20").select(
        "importance_rank", "feature", "importance"
    )


def saved_model_explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an X-learner, and return feature importances for each of its saved outcome and effect models.

    Submodels are reported separately because features that predict streams may not predict lift. The treated arm's top
    features are also included in the evaluation report for the model's predictions.
    """
    training_view = _materialize_training_view(spark, data_dir)
    output_dir = new_run_folder(spark, "explanation")
    model = fit_learner(training_view, "x_learner", PRE_TREATMENT_FEATURES)
    model.save(spark, f"{output_dir}/model")
    predictions = model.transform(training_view).selectExpr(
        *training_view.columns, "ite AS predicted_lift_score", "ite AS ranking_score"
    )
    write_evaluation(
        with_approach_scores(materialize(predictions)),
        output_dir,
        model_path=f"{output_dir}/model",
    )
    return spark.read.parquet(get_table_path(output_dir, IMPORTANCE_TABLE))


def feature_list_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout lift and propensity using pre-treatment features alone and with campaign-time features added.

    Shows whether campaign-time features improve lift estimates or only leak the treatment assignment.
    """
    comparison_df = lift_training.compare_feature_lists(
        _materialize_training_view(spark, data_dir), new_run_folder(spark, "audit")
    )
    return comparison_df.select(
        "feature_list", "track_id", "t", "predicted_lift", "propensity", "tau_mae"
    )


def prediction_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values of the booking features for each track's predicted streams under promotion.

    Explains individual predictions: a track's contributions sum to ``prediction`` minus ``base_value``.
    """
    campaigns = read_table(spark, data_dir, "campaigns")
    return explain.compute_attributions(_fit_promoted_arm_model(campaigns), campaigns)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each booking feature's average impact on the treated arm's predictions across all tracks.

    Unlike split importance, this is measured in streams and treats each categorical column as a single feature.
    """
    return explain.summarize_attributions(prediction_attributions(spark, data_dir))


def _materialize_training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_training_view_from_raw(*read_tables(spark, data_dir, *RAW_TABLES))
    )


def _fit_and_predict_lift(
    spark: SparkSession, data_dir: str, learner: str
) -> DataFrame:
    campaigns = read_table(spark, data_dir, "campaigns")
    return fit_learner(campaigns, learner, BOOKING_FEATURES).transform(campaigns)


def _fit_promoted_arm_model(campaigns: DataFrame) -> OutcomeModel:
    return OutcomeModel.fit(
        campaigns.filter("t = 1"), BOOKING_FEATURES, "streams", TREES_ONLY_SETTINGS
    )
