"""End-to-end pipeline from raw tables to the promotion queue. Stages exchange data through persisted tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklift.columns import (
    CAMPAIGN_LABELS,
    PRE_TREATMENT_FEATURES,
    RANKING_FEATURES,
    FeatureSet,
)
from tracklift.execution import in_background, logged, run_concurrently
from tracklift.models.artifacts import MissingModelError
from tracklift.models.learners import LiftModel, validate_learner
from tracklift.models.rankers import RANKER_SETTINGS, Ranker, validate_ranker
from tracklift.models.regressors import ModelSettings
from tracklift.operators.approaches import with_approach_scores, join_lift_scores
from tracklift.operators.features import training_view, build_training_view_from_raw
from tracklift.operators.ordering import with_rank
from tracklift.operators.queues import QUEUE_LENGTH, queue_change, validate_queue_length
from tracklift.plans.evaluation import Report, write_evaluation
from tracklift.plans.explanation import build_report_sections, write_feature_importance
from tracklift.plans.feature_etl import read_feature_tables, run_feature_etl
from tracklift.plans.lift_training import (
    CATALOG_LEARNERS,
    TRAINING_MANIFEST,
    ite_predictions,
    train_catalog_models,
)
from tracklift.plans.ranking_training import RANKING_MANIFEST, train_rankers
from tracklift.plans.reporting import (
    EXTRACT_ROWS,
    DISPLAY_CAMPAIGN_COLUMNS,
    write_dashboard,
    write_queue,
)
from tracklift.sources import files
from tracklift.sources.schemas import RAW_TABLES
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import (
    get_available_columns,
    read_tables,
    get_table_path,
    write_table,
)

# Training view columns required downstream of the lift models.
_RANKED_COLUMNS = (
    "track_id",
    *DISPLAY_CAMPAIGN_COLUMNS,
    *CAMPAIGN_LABELS.names,
    *RANKING_FEATURES.names,
)

# Columns compared during a refresh, mapped to the aliases for their previous values.
_PREVIOUS_COLUMN_NAMES = {
    "predicted_lift_score": "previous_lift",
    "ranking_score": "previous_score",
    "catalog_rank": "previous_rank",
}


@dataclass(frozen=True)
class PromotionRun:
    """Result of a pipeline run: the persisted queue, the evaluation report and per-stage row counts."""

    queue: DataFrame
    report: Report
    row_counts: dict[str, int]


@logged("Promotion run")
def run_promotion(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    *,
    feature_dir: str | None = None,
    reuse_features: bool = False,
    learner: str = "x_learner",
    ranker: str = "pairwise",
    features: FeatureSet = PRE_TREATMENT_FEATURES,
    lift_settings: ModelSettings = ModelSettings(),
    ranker_settings: ModelSettings = RANKER_SETTINGS,
    queue_length: int = QUEUE_LENGTH,
) -> PromotionRun:
    """Build features, train lift models and rankers, and write the queue, report and dashboard tables.

    With ``reuse_features``, existing feature tables are read from ``feature_dir``, which defaults to
    ``<output_dir>/features``. ``features`` selects the training view columns used by the lift models; missing and
    latent columns are excluded.

    Most of the report covers all tracks, including the 75% used to train the ranker. The ``held_out`` section has
    each primary model's metrics on its holdout set.
    """
    validate_learner(learner, CATALOG_LEARNERS)
    validate_ranker(ranker)
    validate_queue_length(queue_length)
    feature_dir = feature_dir or f"{output_dir}/features"
    report_dir = f"{output_dir}/evaluation"
    raw_tables = dict(zip(RAW_TABLES, read_tables(spark, raw_dir, *RAW_TABLES)))
    feature_tables = (
        read_feature_tables(spark, feature_dir)
        if reuse_features
        else run_feature_etl(spark, raw_dir, feature_dir)
    )
    view = training_view(feature_tables, truth=raw_tables["campaigns"])
    view = materialize(
        view.select(get_available_columns(view, [*_RANKED_COLUMNS, *features.names]))
    )

    lift_result = train_catalog_models(
        view, f"{output_dir}/uplift", learner, lift_settings, features
    )
    with in_background(spark) as submit:
        t_learner = lift_result.models["t_learner"]
        submit(
            write_feature_importance,
            spark,
            t_learner.encoder,
            {"treated": t_learner.parts["treated"]},
            report_dir,
        )
        scores_df = train_rankers(
            build_ranker_inputs(view, lift_result.predictions),
            f"{output_dir}/ranking",
            ranker,
            ranker_settings,
        )

    # The scores table is sorted by rank, so this filter scans only the start of it.
    top_tracks_df = scores_df.filter(
        col("catalog_rank") <= max(queue_length, EXTRACT_ROWS)
    )
    ranking_manifest = files.read_json(
        spark, f"{output_dir}/ranking/{RANKING_MANIFEST}"
    )
    holdout_metrics = {
        "uplift_model": lift_result.held_out,
        "ranking_model": ranking_manifest["held_out"],
    }
    sections = {"held_out": holdout_metrics, **build_report_sections(spark, report_dir)}
    with in_background(spark) as submit:
        report_future = submit(
            write_evaluation, with_approach_scores(scores_df), report_dir, sections
        )
        queue_df = write_queue(top_tracks_df, output_dir, queue_length)
        stage_tables = {
            **raw_tables,
            **feature_tables,
            "training_view": view,
            "ite_predictions": lift_result.predictions,
            "ranking_scores": scores_df,
            "top_promotion_candidates": queue_df,
        }
        count_futures = {name: submit(df.count) for name, df in stage_tables.items()}
    row_counts = {name: future.result() for name, future in count_futures.items()}
    write_dashboard(top_tracks_df, report_future.result(), f"{output_dir}/dashboard")
    files.write_json(spark, f"{output_dir}/row_counts.json", row_counts)
    return PromotionRun(queue_df, report_future.result(), row_counts)


def refresh_queue(
    spark: SparkSession,
    raw_dir: str,
    run_dir: str,
    queue_length: int = QUEUE_LENGTH,
    from_month: int | None = None,
) -> DataFrame:
    """Run ``rescore`` on the current raw tables, optionally filtering history to ``month_index >= from_month``."""
    tracks_df, history_df, campaigns_df = read_tables(spark, raw_dir, *RAW_TABLES)
    if from_month is not None:
        history_df = history_df.filter(col("month_index") >= from_month)
    return rescore(
        build_training_view_from_raw(tracks_df, history_df, campaigns_df),
        run_dir,
        queue_length,
    )


@logged("Queue refresh")
def rescore(
    view: DataFrame, run_dir: str, queue_length: int = QUEUE_LENGTH
) -> DataFrame:
    """Score a newer training ``view`` with a run's saved primary learner and ranker, without retraining.

    Overwrites the run's ``ite_predictions``, ``ranking_scores`` and queue. Writes and returns ``queue_changes``:
    each track's previous (null for new tracks) and current lift, score and rank, and its queue status
    (``entered``, ``left``, ``stayed`` or ``outside``).
    """
    validate_queue_length(queue_length)
    spark = view.sparkSession
    lift_dir = f"{run_dir}/uplift"
    ranking_dir = f"{run_dir}/ranking"
    learner, ranker = run_concurrently(
        spark,
        lambda: LiftModel.load(
            spark,
            _get_primary_model_path(
                spark, lift_dir, TRAINING_MANIFEST, "primary_learner"
            ),
        ),
        lambda: Ranker.load(
            spark,
            _get_primary_model_path(spark, ranking_dir, RANKING_MANIFEST, "primary"),
        ),
    )
    scores_path = get_table_path(ranking_dir, "ranking_scores")
    changes_path = get_table_path(run_dir, "queue_changes")
    if files.exists(spark, f"{scores_path}/_SUCCESS"):
        previous_df = spark.read.parquet(scores_path).withColumnsRenamed(
            _PREVIOUS_COLUMN_NAMES
        )
    else:
        # An earlier refresh was interrupted while overwriting the scores. Recover them from ``queue_changes``.
        previous_df = materialize(spark.read.parquet(changes_path))
    previous_df = previous_df.select("track_id", *_PREVIOUS_COLUMN_NAMES.values())

    view = materialize(
        view.select(
            get_available_columns(view, [*_RANKED_COLUMNS, *learner.encoder.columns])
        )
    )
    predictions_df = write_table(
        ite_predictions(learner, view), get_table_path(lift_dir, "ite_predictions")
    )
    scored_df = materialize(ranker.transform(build_ranker_inputs(view, predictions_df)))
    ranked_df = materialize(with_rank(scored_df, "ranking_score", "catalog_rank"))
    comparison_df = ranked_df.join(previous_df, "track_id", "left").select(
        *previous_df.columns,
        *_PREVIOUS_COLUMN_NAMES,
        queue_change("previous_rank", "catalog_rank", queue_length),
    )
    # Write the comparison before overwriting the previous scores so that they remain recoverable.
    changes_df = write_table(comparison_df, changes_path)
    run_concurrently(
        spark,
        lambda: write_table(ranked_df.orderBy("catalog_rank"), scores_path),
        lambda: write_queue(
            ranked_df.filter(col("catalog_rank") <= queue_length), run_dir, queue_length
        ),
    )
    return changes_df


def build_ranker_inputs(view: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Select the training view columns needed for ranking and reporting, and join each track's predicted lift."""
    return join_lift_scores(
        view.select(get_available_columns(view, _RANKED_COLUMNS)), predictions_df
    )


def _get_primary_model_path(
    spark: SparkSession, model_dir: str, manifest_file: str, manifest_key: str
) -> str:
    if not files.exists(spark, f"{model_dir}/{manifest_file}"):
        raise MissingModelError(
            f"No trained model at {model_dir}; run a training job first"
        )
    return f"{model_dir}/{files.read_json(spark, f'{model_dir}/{manifest_file}')[manifest_key]}"
