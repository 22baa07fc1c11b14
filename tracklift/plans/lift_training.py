"""Training, comparing and saving lift models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, lit, when

from tracklift.columns import (
    BOOKING_FEATURES,
    CAMPAIGN_LABELS,
    FEATURE_LISTS,
    OBSERVATION_LABELS,
    PRE_TREATMENT_FEATURES,
    SCORING_FEATURES,
    FeatureSet,
    LabelColumns,
)
from tracklift.execution import in_background, logged, run_concurrently
from tracklift.functions.arms import has_treatment_and_outcome
from tracklift.models.learners import (
    LEARNERS,
    LiftModel,
    fit_learner,
    fit_learners,
    validate_learner,
)
from tracklift.models.regressors import ModelSettings
from tracklift.models.scoring import score_candidates
from tracklift.operators.features import drop_latent_columns
from tracklift.operators.lift_metrics import effect_error_aggs, compute_scorecard
from tracklift.operators.splits import LIFT_TEST_FRACTION, with_test_flag
from tracklift.sources import files
from tracklift.sources.tables import (
    get_available_columns,
    require_columns,
    create_small_dataframe,
    get_table_path,
    write_table,
)

CATALOG_LEARNERS = ("t_learner", "s_learner", "x_learner")
SCORING_LEARNERS = ("t_learner", "x_learner", "r_learner")

TRAINING_MANIFEST = "training_manifest.json"


@dataclass(frozen=True)
class CatalogTrainingResult:
    """Fitted models by learner name, with the primary model's saved predictions and holdout error metrics."""

    models: dict[str, LiftModel]
    predictions: DataFrame
    held_out: dict[str, float | None]


def assign_holdout_split(
    rows: DataFrame,
    labels: LabelColumns,
    seed: int,
    test_share: float = LIFT_TEST_FRACTION,
    stratify: bool = True,
) -> DataFrame:
    """Filter to rows with a valid treatment and outcome and add ``is_test``, optionally stratified by treatment arm."""
    require_columns(
        rows, ["track_id", labels.treatment, labels.outcome], "the training data"
    )
    return with_test_flag(
        rows.filter(has_treatment_and_outcome(labels)),
        test_share,
        labels.treatment if stratify else None,
        seed=seed,
    )


@logged("Lift model training")
def train_catalog_models(
    view: DataFrame,
    output_dir: str,
    primary: str = "x_learner",
    settings: ModelSettings = ModelSettings(),
    features: FeatureSet = PRE_TREATMENT_FEATURES,
    labels: LabelColumns = CAMPAIGN_LABELS,
) -> CatalogTrainingResult:
    """Fit and save the T-, S- and X-learners on 80% of each treatment arm of a materialized training ``view``.

    Writes the ``primary`` learner's predictions for every track in the view to ``ite_predictions``. The manifest
    records each learner's error metrics on the 20% holdout set.
    """
    validate_learner(primary, CATALOG_LEARNERS)
    spark = view.sparkSession
    dataset = assign_holdout_split(view, labels, settings.seed)
    models = fit_learners(
        dataset.filter("NOT is_test"), CATALOG_LEARNERS, features, labels, settings
    )
    model_paths = {name: f"{output_dir}/{name}" for name in models}
    predictions_path = get_table_path(output_dir, "ite_predictions")
    with in_background(spark) as submit:
        metric_futures = {
            name: submit(
                _compute_error_metrics, model, dataset.filter("is_test"), labels
            )
            for name, model in models.items()
        }
        for name, path in model_paths.items():
            submit(models[name].save, spark, path)
        predictions = write_table(
            ite_predictions(models[primary], view), predictions_path
        )
    manifest = {
        "models": model_paths,
        "primary_learner": primary,
        "feature_columns": models[primary].encoder.columns,
        "predictions_path": predictions_path,
        "held_out": {name: future.result() for name, future in metric_futures.items()},
    }
    files.write_json(spark, f"{output_dir}/{TRAINING_MANIFEST}", manifest)
    return CatalogTrainingResult(models, predictions, manifest["held_out"][primary])


@logged("Scoring model training")
def train_scoring_model(
    observations: DataFrame,
    output_dir: str,
    learner: str = "x_learner",
    settings: ModelSettings = ModelSettings(),
    features: FeatureSet = SCORING_FEATURES,
    labels: LabelColumns = OBSERVATION_LABELS,
    test_share: float = LIFT_TEST_FRACTION,
    stratify: bool = True,
) -> DataFrame:
    """Fit the candidate scoring model, evaluate it on the holdout set, and return predictions for both splits.

    Writes ``model``, ``predictions``, ``evaluation.json`` and ``manifest.json``.
    """
    validate_learner(learner, SCORING_LEARNERS)
    spark = observations.sparkSession
    started_at = datetime.now(UTC)
    dataset = assign_holdout_split(
        observations, labels, settings.seed, test_share, stratify
    )
    model = fit_learner(
        drop_latent_columns(dataset).filter("NOT is_test"),
        learner,
        features,
        labels,
        settings,
    )
    finished_at = datetime.now(UTC)
    manifest = {
        "learner": learner,
        "artifact": f"{output_dir}/model",
        "metrics": f"{output_dir}/evaluation.json",
        "predictions": get_table_path(output_dir, "predictions"),
        "feature_columns": model.encoder.columns,
    }
    is_test = col("is_test")
    treatment = col(labels.treatment)
    with in_background(spark) as submit:
        submit(model.save, spark, manifest["artifact"])
        predictions = write_table(
            score_candidates(model, dataset), manifest["predictions"]
        )
        split_stats = predictions.agg(
            count_if(~is_test).alias("train_size"),
            count_if(is_test).alias("test_size"),
            avg(when(~is_test, treatment)).alias("train_promotion_rate"),
            avg(when(is_test, treatment)).alias("test_promotion_rate"),
        )
        split_stats_future = submit(split_stats.first)
        holdout_metrics = (
            compute_scorecard(predictions.filter(is_test), "incremental_lift", labels)
            .drop("row_count")
            .first()
        )
    metrics = {
        "learner": learner,
        **holdout_metrics.asDict(),
        **split_stats_future.result().asDict(),
        "trained_at": finished_at.isoformat(),
        "training_seconds": (finished_at - started_at).total_seconds(),
    }
    files.write_json(spark, manifest["metrics"], metrics)
    files.write_json(spark, f"{output_dir}/manifest.json", manifest)
    return drop_latent_columns(predictions)


@logged("Learner comparison")
def compare_learners(
    campaigns: DataFrame,
    output_dir: str,
    settings: ModelSettings = ModelSettings(),
    features: FeatureSet = BOOKING_FEATURES,
    labels: LabelColumns = CAMPAIGN_LABELS,
) -> DataFrame:
    """Fit all four learners on the same split, and return holdout predictions with each learner's error metrics.

    Writes the full scorecards to ``learner_metrics.json``. ``is_best`` marks the lowest mean absolute error.
    """
    spark = campaigns.sparkSession
    dataset = assign_holdout_split(campaigns, labels, settings.seed)
    models = fit_learners(
        dataset.filter("NOT is_test"), list(LEARNERS), features, labels, settings
    )
    output_columns = [
        "track_id",
        col("ite").alias("predicted_lift"),
        *get_available_columns(dataset, labels.names),
    ]
    prediction_dfs = [
        model.transform(dataset.filter("is_test")).select(
            lit(name).alias("learner"), *output_columns
        )
        for name, model in models.items()
    ]
    predictions = write_table(
        reduce(DataFrame.unionByName, prediction_dfs),
        get_table_path(output_dir, "held_out_predictions"),
    )

    scorecards = [
        row.asDict()
        for row in compute_scorecard(
            predictions, "predicted_lift", labels, by=["learner"]
        ).collect()
    ]
    scorecards.sort(
        key=lambda scorecard: (
            scorecard.get("tau_mae") is None,
            scorecard.get("tau_mae"),
            scorecard["learner"],
        )
    )
    files.write_json(
        spark,
        f"{output_dir}/learner_metrics.json",
        {scorecard["learner"]: scorecard for scorecard in scorecards},
    )
    metrics = create_small_dataframe(
        spark,
        [
            {**scorecard, "is_best": scorecard is scorecards[0]}
            for scorecard in scorecards
        ],
        "learner STRING, mean_predicted_lift DOUBLE, tau_mae DOUBLE, tau_rmse DOUBLE, is_best BOOLEAN",
    )
    return predictions.select("learner", "track_id", "predicted_lift").join(
        broadcast(metrics), "learner"
    )


@logged("Feature list audit")
def compare_feature_lists(
    view: DataFrame,
    output_dir: str,
    feature_lists: Mapping[str, FeatureSet] = FEATURE_LISTS,
    settings: ModelSettings = ModelSettings(),
    labels: LabelColumns = CAMPAIGN_LABELS,
) -> DataFrame:
    """Fit and save an X-learner per feature list, and return the holdout predictions.

    All models use the same split of the materialized ``view``. A ``propensity`` near 0 or 1 indicates that the
    features leak the treatment assignment. Each list's scorecard is written to ``feature_list_metrics.json``, and its
    mean absolute error is returned as ``tau_mae``.
    """
    spark = view.sparkSession
    dataset = assign_holdout_split(view, labels, settings.seed)
    output_columns = [
        "track_id",
        col("ite").alias("predicted_lift"),
        "propensity",
        *get_available_columns(dataset, labels.names),
    ]

    def fit_and_predict(name: str) -> DataFrame:
        model = fit_learner(
            dataset.filter("NOT is_test"),
            "x_learner",
            feature_lists[name],
            labels,
            settings,
        )
        model.save(spark, f"{output_dir}/{name}")
        return model.transform(dataset.filter("is_test")).select(
            lit(name).alias("feature_list"), *output_columns
        )

    prediction_dfs = run_concurrently(
        spark, *(partial(fit_and_predict, name) for name in feature_lists)
    )
    predictions = write_table(
        reduce(DataFrame.unionByName, prediction_dfs),
        get_table_path(output_dir, "held_out_predictions"),
    )
    scorecards = [
        row.asDict()
        for row in compute_scorecard(
            predictions, "predicted_lift", labels, by=["feature_list"]
        ).collect()
    ]
    files.write_json(
        spark,
        f"{output_dir}/feature_list_metrics.json",
        {scorecard["feature_list"]: scorecard for scorecard in scorecards},
    )
    metrics = create_small_dataframe(
        spark, scorecards, "feature_list STRING, tau_mae DOUBLE"
    )
    return predictions.join(broadcast(metrics), "feature_list")


def estimate_lift_per_outcome(
    campaigns: DataFrame,
    outcomes: Sequence[str],
    learner: str = "x_learner",
    settings: ModelSettings = ModelSettings(),
    features: FeatureSet = BOOKING_FEATURES,
) -> DataFrame:
    """Fit one model per outcome concurrently, and return ``mu_0``, ``mu_1`` and ``ite`` per campaign and outcome."""
    fit_tasks = [
        partial(
            fit_learner,
            campaigns,
            learner,
            features,
            replace(CAMPAIGN_LABELS, outcome=outcome),
            settings,
        )
        for outcome in outcomes
    ]
    prediction_dfs = [
        model.transform(campaigns).select(
            "track_id", lit(outcome).alias("outcome"), "mu_0", "mu_1", "ite"
        )
        for outcome, model in zip(
            outcomes, run_concurrently(campaigns.sparkSession, *fit_tasks)
        )
    ]
    return reduce(DataFrame.unionByName, prediction_dfs)


def ite_predictions(model: LiftModel, view: DataFrame) -> DataFrame:
    """Predict each track's lift and both potential outcomes, using the column names expected downstream."""
    return model.transform(view).selectExpr(
        "track_id",
        "ite AS predicted_lift_score",
        "mu_0",
        "mu_1",
        "mu_0 AS control_outcome_pred",
        "mu_1 AS treatment_outcome_pred",
    )


def _compute_error_metrics(
    model: LiftModel, rows: DataFrame, labels: LabelColumns
) -> dict[str, float | None]:
    """Compute the factual outcome MAE and, if ground truth is available, the treatment effect errors."""
    factual_prediction = when(col(labels.treatment) == 1, col("mu_1")).otherwise(
        col("mu_0")
    )
    metric_aggs = [
        avg(F.abs(factual_prediction - col(labels.outcome))).alias("outcome_mae")
    ]
    if labels.truth in rows.columns:
        metric_aggs += effect_error_aggs("ite", labels.truth)
    return model.transform(rows).agg(*metric_aggs).first().asDict()
