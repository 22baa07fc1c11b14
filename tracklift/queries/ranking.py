"""Second-stage rankers trained on predicted lift, quality and history, and the end-to-end promotion pipeline."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tracklift.columns import RANKING_FEATURES
from tracklift.models.rankers import RANKER_SETTINGS, Ranker, fit_ranker
from tracklift.models.regressors import ModelSettings
from tracklift.operators.approaches import join_lift_scores
from tracklift.operators.features import build_training_view_from_raw, with_rates
from tracklift.operators.ordering import with_rank
from tracklift.plans.end_to_end import run_promotion
from tracklift.plans.ranking_training import (
    compare_rankers,
    rank_by_observed_lift,
    build_ranking_examples,
    train_rankers,
)
from tracklift.queries.inputs import read_campaigns_with_lift
from tracklift.sources.schemas import RAW_TABLES
from tracklift.sources.scratch import materialize, new_run_folder
from tracklift.sources.tables import read_table, read_tables

TREE_RANKER_SETTINGS = replace(RANKER_SETTINGS, estimator="boosted_trees", trees=5)

_RESULT_COLUMNS = ("track_id", "relevance", "is_test", "ranking_score")


def pointwise_ranker(
    spark: SparkSession, data_dir: str, settings: ModelSettings = TREE_RANKER_SETTINGS
) -> DataFrame:
    """Score tracks with a boosted-tree regressor fitted to the relevance label.

    This is the cheapest ranker and the baseline for the pairwise ones. ``is_test`` rows are excluded from training.
    """
    examples = _load_ranking_examples(spark, data_dir)
    return (
        fit_ranker(examples.filter("NOT is_test"), "pointwise", settings)
        .transform(examples)
        .select(*_RESULT_COLUMNS)
    )


def lambdamart_ranker(
    spark: SparkSession, data_dir: str, settings: ModelSettings = TREE_RANKER_SETTINGS
) -> DataFrame:
    """Train and save a LambdaMART ranker on nDCG-weighted pairs, then score tracks with the reloaded model.

    Errors near the top of the ranking are penalized most, as those tracks get promoted. All training tracks form a
    single query group.
    """
    examples = _load_ranking_examples(spark, data_dir)
    model_path = new_run_folder(spark, "lambdamart")
    fit_ranker(examples.filter("NOT is_test"), "lambdamart", settings).save(
        spark, model_path
    )
    return Ranker.load(spark, model_path).transform(examples).select(*_RESULT_COLUMNS)


def genre_grouped_ranker(
    spark: SparkSession, data_dir: str, settings: ModelSettings = RANKER_SETTINGS
) -> DataFrame:
    """Score and rank tracks within each genre, using a single ranker trained only on same-genre pairs.

    Used when slots are allocated per genre, where differences in lift between genres are irrelevant.
    """
    examples = _load_ranking_examples(spark, data_dir, keep=["genre"])
    ranker = fit_ranker(
        examples.filter("NOT is_test"), "pairwise", settings, by=["genre"]
    )
    scored_df = ranker.transform(examples).select(
        "track_id", "genre", "relevance", "is_test", "ranking_score"
    )
    return with_rank(
        materialize(scored_df), "ranking_score", "genre_rank", by=["genre"]
    )


def ranker_comparison(
    spark: SparkSession, data_dir: str, settings: ModelSettings = RANKER_SETTINGS
) -> DataFrame:
    """Compare holdout nDCG, average precision and precision for the three rankers and the stored lift scores.

    Used to select the primary ranker and to check whether a second stage improves on ranking by lift alone.
    """
    return compare_rankers(_load_ranking_examples(spark, data_dir), settings)


def ranking_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the rankers, and return the pairwise ranker's score and rank for every track.

    The rankers use lift, quality, popularity, history and engagement to identify the top quartile by treatment effect.
    """
    *raw_tables, lift_scores = read_tables(
        spark, data_dir, *RAW_TABLES, "prior_lift_scores"
    )
    scores = train_rankers(
        join_lift_scores(build_training_view_from_raw(*raw_tables), lift_scores),
        new_run_folder(spark, "ranking"),
    )
    return scores.select(*_RESULT_COLUMNS, "catalog_rank")


def observed_lift_ranking_job(
    spark: SparkSession, data_dir: str, outcome: str = "saves"
) -> DataFrame:
    """Rank tracks by their lift in ``outcome`` without using ground-truth effects.

    Real campaigns have no ground truth, so each label compares the observed outcome with the predicted counterfactual.
    """
    campaigns = read_table(spark, data_dir, "campaigns")
    return rank_by_observed_lift(
        campaigns, new_run_folder(spark, "observed"), outcome
    ).select(
        "track_id",
        "is_test",
        "mu_0",
        "mu_1",
        "observed_lift",
        "relevance",
        "ranking_score",
        "catalog_rank",
    )


def end_to_end_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw tables and return the promotion queue.

    Writes the features, lift models, rankers, evaluation and dashboard tables. See ``plans.end_to_end`` for the
    available options.
    """
    queue = run_promotion(spark, data_dir, new_run_folder(spark, "promotion")).queue
    return queue.select(
        "promotion_rank",
        "track_id",
        "genre",
        "artist_tier",
        "predicted_lift_score",
        "ranking_score",
    )


def _load_ranking_examples(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build ranking examples from the features available in the campaigns and stored lift scores."""
    campaigns = with_rates(read_campaigns_with_lift(spark, data_dir), ["save_rate"])
    feature_columns = RANKING_FEATURES.allowed_in(campaigns.columns).names
    return build_ranking_examples(
        campaigns.select("track_id", *keep, "true_ite_streams", *feature_columns)
    )
