"""Commands for model training and scoring."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from tracklift.cli.common import Commands, read_input, show
from tracklift.columns import (
    CAMPAIGN_LABELS,
    FEATURE_LISTS,
    SCORING_FEATURES,
    FeatureSet,
)
from tracklift.models.artifacts import describe_model
from tracklift.models.rankers import RANKER_SETTINGS, RANKERS
from tracklift.models.regressors import (
    ESTIMATORS,
    FULL_LIFT_SETTINGS,
    FULL_RANKER_SETTINGS,
    ModelSettings,
)
from tracklift.operators.approaches import join_lift_scores
from tracklift.operators.features import training_view
from tracklift.operators.queues import QUEUE_LENGTH
from tracklift.operators.splits import LIFT_TEST_FRACTION
from tracklift.operators.validation import DEFAULT_TOP_K
from tracklift.plans import lift_training, ranking_training, scoring
from tracklift.plans.end_to_end import refresh_queue, run_promotion
from tracklift.plans.feature_etl import read_feature_tables
from tracklift.sources import files
from tracklift.sources.schemas import (
    DOUBLE,
    TEXT,
    build_schema,
    build_model_input_schema,
)
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import read_by_suffix


def register(commands: Commands) -> None:
    command = commands.add(run, "raw_dir", "output_dir")
    command.add_argument(
        "--feature-dir",
        help="where the feature tables go; by default inside output_dir",
    )
    command.add_argument(
        "--reuse-features",
        action="store_true",
        help="start from feature tables written earlier",
    )
    command.add_argument("--queue-length", type=int, default=QUEUE_LENGTH)
    _add_feature_list_option(command)
    _add_training_options(
        command, learners=lift_training.CATALOG_LEARNERS, rankers=RANKERS
    )

    command = commands.add(refresh, "raw_dir", "run_dir")
    command.add_argument("--queue-length", type=int, default=QUEUE_LENGTH)
    command.add_argument(
        "--from-month", type=int, help="the lowest month_index of the history to use"
    )

    command = commands.add(train_lift, "feature_dir", "output_dir")
    _add_feature_list_option(command)
    _add_training_options(command, learners=lift_training.CATALOG_LEARNERS)

    command = commands.add(
        train_rankers, "feature_dir", "lift_scores_path", "output_dir"
    )
    command.add_argument(
        "--truth",
        help="a table with track_id and the label; where none is, the lift stands in",
    )
    command.add_argument(
        "--label",
        default=CAMPAIGN_LABELS.truth,
        help="the column whose top quarter is relevant",
    )
    _add_training_options(command, rankers=RANKERS)

    command = commands.add(rank_observed_lift, "campaigns_path", "output_dir")
    command.add_argument(
        "--outcome",
        default=CAMPAIGN_LABELS.outcome,
        help="the column whose lift is ranked by",
    )
    _add_training_options(command, learners=["t_learner"], rankers=["pairwise"])

    command = commands.add(train, "observations_path", "output_dir")
    command.add_argument(
        "--categorical",
        nargs="*",
        default=SCORING_FEATURES.categorical,
        metavar="COLUMN",
    )
    command.add_argument(
        "--numeric", nargs="*", default=SCORING_FEATURES.numeric, metavar="COLUMN"
    )
    command.add_argument("--test-share", type=float, default=LIFT_TEST_FRACTION)
    command.add_argument(
        "--stratify",
        action=BooleanOptionalAction,
        default=True,
        help="hold out each arm alike",
    )
    _add_training_options(command, learners=lift_training.SCORING_LEARNERS)

    commands.add(model_info, "model_path")
    commands.add(metrics, "output_dir")
    for job in (score, rank):
        command = commands.add(job, "input_path", "output_path", "model_path")
        command.add_argument(
            "--min-uplift", type=float, default=0.0, help="applies only if above 0"
        )
        if job is rank:
            command.add_argument("--top-k", type=int, default=DEFAULT_TOP_K)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline from the raw tables to the promotion queue."""
    result = run_promotion(
        spark,
        args.raw_dir,
        args.output_dir,
        feature_dir=args.feature_dir,
        reuse_features=args.reuse_features,
        learner=args.learner,
        ranker=args.ranker,
        features=FEATURE_LISTS[args.feature_list],
        lift_settings=_build_lift_settings(args),
        ranker_settings=_build_ranker_settings(args),
        queue_length=args.queue_length,
    )
    show({"row_counts": result.row_counts, **result.report})


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh a run's scores and queue from newer raw tables using its saved models."""
    changes = refresh_queue(
        spark, args.raw_dir, args.run_dir, args.queue_length, args.from_month
    )
    show(dict(changes.groupBy("queue_change").count().collect()))


def train_lift(spark: SparkSession, args: Namespace) -> None:
    """Train the lift models on stored feature tables and score every track."""
    training_df = materialize(
        training_view(read_feature_tables(spark, args.feature_dir))
    )
    features = FEATURE_LISTS[args.feature_list]
    lift_training.train_catalog_models(
        training_df, args.output_dir, args.learner, _build_lift_settings(args), features
    )


def train_rankers(spark: SparkSession, args: Namespace) -> None:
    """Train the rankers on stored feature tables and lift scores, and rank every track."""
    features_df = training_view(read_feature_tables(spark, args.feature_dir))
    if args.truth:
        labels_df = read_by_suffix(
            spark, args.truth, build_schema(track_id=TEXT, **{args.label: DOUBLE})
        )
        features_df = features_df.drop(args.label).join(labels_df, "track_id", "left")
    training_df = join_lift_scores(
        features_df, read_input(spark, args.lift_scores_path, "prior_lift_scores")
    )
    ranking_training.train_rankers(
        training_df,
        args.output_dir,
        args.ranker,
        _build_ranker_settings(args),
        args.label,
    )


def rank_observed_lift(spark: SparkSession, args: Namespace) -> None:
    """Rank a campaign's tracks by observed lift in one outcome when ground-truth effects are unavailable."""
    campaigns = read_input(spark, args.campaigns_path, "campaigns")
    settings = _build_lift_settings(args)
    ranking_training.rank_by_observed_lift(
        campaigns, args.output_dir, args.outcome, settings, _build_ranker_settings(args)
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the candidate scoring model."""
    features = FeatureSet(tuple(args.categorical), tuple(args.numeric))
    lift_training.train_scoring_model(
        read_by_suffix(
            spark,
            args.observations_path,
            build_model_input_schema("campaign_observations", features),
        ),
        args.output_dir,
        args.learner,
        _build_lift_settings(args),
        features,
        test_share=args.test_share,
        stratify=args.stratify,
    )
    metrics(spark, args)


def model_info(spark: SparkSession, args: Namespace) -> None:
    """Show the kind, version, features and settings of a saved model."""
    metadata = describe_model(spark, args.model_path)
    show(
        {
            key: metadata[key]
            for key in ("kind", "version", "feature_columns", "settings")
        }
    )


def metrics(spark: SparkSession, args: Namespace) -> None:
    """Show the holdout metrics recorded by the train job."""
    show(files.read_json(spark, f"{args.output_dir}/evaluation.json"))


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet or CSV file of candidates."""
    scoring.score_file(
        spark, args.input_path, args.output_path, args.model_path, args.min_uplift
    )


def rank(spark: SparkSession, args: Namespace) -> None:
    """Select the top candidates by predicted lift from promotion."""
    scoring.rank_file(
        spark,
        args.input_path,
        args.output_path,
        args.model_path,
        args.top_k,
        args.min_uplift,
    ).show(10)


def _add_feature_list_option(command: ArgumentParser) -> None:
    help_text = "full adds the campaign's own attributes and rates, which give the treatment away"
    command.add_argument(
        "--feature-list", choices=FEATURE_LISTS, default="pre_campaign", help=help_text
    )


def _add_training_options(
    command: ArgumentParser, learners: Sequence[str] = (), rankers: Sequence[str] = ()
) -> None:
    command.add_argument(
        "--full-size",
        action="store_true",
        help="hundreds of deep trees instead of the quick default",
    )
    if len(learners) > 1:
        command.add_argument("--learner", choices=learners, default="x_learner")
    if len(rankers) > 1:
        command.add_argument("--ranker", choices=rankers, default="pairwise")
    if learners:
        _add_settings_options(command, "--")
    if rankers:
        _add_settings_options(command, "--ranker-")


def _add_settings_options(command: ArgumentParser, prefix: str) -> None:
    for setting in fields(ModelSettings):
        option = prefix + setting.name.replace("_", "-")
        if setting.type is bool:
            command.add_argument(option, action=BooleanOptionalAction)
        else:
            command.add_argument(
                option,
                type=setting.type,
                choices=ESTIMATORS if setting.name == "estimator" else None,
            )


def _build_lift_settings(args: Namespace) -> ModelSettings:
    return _apply_overrides(
        FULL_LIFT_SETTINGS if args.full_size else ModelSettings(), args, ""
    )


def _build_ranker_settings(args: Namespace) -> ModelSettings:
    return _apply_overrides(
        FULL_RANKER_SETTINGS if args.full_size else RANKER_SETTINGS, args, "ranker_"
    )


def _apply_overrides(
    preset: ModelSettings, args: Namespace, prefix: str
) -> ModelSettings:
    overrides = {
        setting.name: getattr(args, prefix + setting.name)
        for setting in fields(ModelSettings)
    }
    return replace(
        preset,
        **{name: value for name, value in overrides.items() if value is not None},
    )
