"""Training and saving the second-stage rankers."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tracklift.columns import BOOKING_FEATURES, CAMPAIGN_LABELS, RANKING_FEATURES
from tracklift.execution import in_background, logged, run_concurrently
from tracklift.functions.numeric import finite_or_default
from tracklift.models.learners import fit_learner
from tracklift.models.rankers import (
    RANKER_SETTINGS,
    RANKERS,
    fit_rankers,
    validate_ranker,
)
from tracklift.models.regressors import ModelSettings
from tracklift.operators.features import with_rates, with_track_quality
from tracklift.operators.ordering import with_rank
from tracklift.operators.ranking_metrics import compute_ranking_metrics
from tracklift.operators.relevance import with_relevance
from tracklift.operators.splits import RANKING_TEST_FRACTION, is_held_out
from tracklift.sources import files
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import (
    get_available_columns,
    require_columns,
    get_table_path,
    write_table,
)

PAIRWISE_RANKERS = ("pairwise", "lambdamart")

RANKING_MANIFEST = "manifest.json"


def build_ranking_examples(
    rows: DataFrame,
    seed: int = RANKER_SETTINGS.seed,
    label: str = CAMPAIGN_LABELS.truth,
) -> DataFrame:
    """Materialize tracks with lift predictions, adding ``track_quality_score``, ``relevance`` and ``is_test``.

    The top quartile by the ``label`` column is relevant. Falls back to predicted lift if the label is null or missing.
    """
    require_columns(rows, ["track_id", "predicted_lift_score"], "the ranking data")
    materialized = materialize(with_track_quality(rows))
    labelled, is_test = run_concurrently(
        rows.sparkSession,
        lambda: with_relevance(materialized, truth=label),
        lambda: is_held_out(materialized, RANKING_TEST_FRACTION, seed=seed),
    )
    return labelled.drop("target", "threshold").withColumn("is_test", is_test)


@logged("Ranker training")
def train_rankers(
    rows: DataFrame,
    output_dir: str,
    primary: str = "pairwise",
    settings: ModelSettings = RANKER_SETTINGS,
    label: str = CAMPAIGN_LABELS.truth,
    others: Sequence[str] = PAIRWISE_RANKERS,
) -> DataFrame:
    """Fit and save the ``primary`` ranker and ``others`` on 75% of ``rows``, and score all rows with ``primary``.

    Writes and returns ``ranking_scores``: the examples with ``ranking_score`` and ``catalog_rank``, in rank order.
    See ``build_ranking_examples`` for ``label``. The manifest records ranking metrics on the 25% holdout set.
    """
    validate_ranker(primary)
    spark = rows.sparkSession
    examples = build_ranking_examples(rows, settings.seed, label)
    rankers = fit_rankers(
        examples.filter("NOT is_test"), sorted({*others, primary}), settings
    )
    model_paths = {name: f"{output_dir}/{name}" for name in rankers}
    scores_path = get_table_path(output_dir, "ranking_scores")
    with in_background(spark) as submit:
        for name, path in model_paths.items():
            submit(rankers[name].save, spark, path)
        scored = materialize(rankers[primary].transform(examples))
        metrics_future = submit(
            lambda: compute_ranking_metrics(
                scored.filter("is_test"), "ranking_score"
            ).first()
        )
        scores = write_table(
            with_rank(scored, "ranking_score", "catalog_rank"), scores_path
        )
    manifest = {
        "primary": primary,
        "models": model_paths,
        "features": rankers[primary].encoder.columns,
        "target": (
            label if get_available_columns(rows, [label]) else "predicted_lift_score"
        ),
        "held_out": metrics_future.result().asDict(),
        "output": scores_path,
    }
    files.write_json(spark, f"{output_dir}/{RANKING_MANIFEST}", manifest)
    return scores


@logged("Ranking by observed lift")
def rank_by_observed_lift(
    campaigns: DataFrame,
    output_dir: str,
    outcome: str,
    lift_settings: ModelSettings = ModelSettings(),
    ranker_settings: ModelSettings = RANKER_SETTINGS,
) -> DataFrame:
    """Train the pairwise ranker without ground-truth effects, and return the scores from ``train_rankers``.

    The ``observed_lift`` label is imputed from the observed ``outcome`` and the predicted counterfactual (``mu_0`` or
    ``mu_1``), falling back to predicted lift if the treatment or outcome is missing. Neither model is trained on
    holdout rows.
    """
    labels = replace(CAMPAIGN_LABELS, outcome=outcome)
    # The split is deterministic given the keys and seed, so the ranker uses the same holdout set.
    is_test = is_held_out(campaigns, RANKING_TEST_FRACTION, seed=ranker_settings.seed)
    model = fit_learner(
        campaigns.filter(~is_test), "t_learner", BOOKING_FEATURES, labels, lift_settings
    )

    predictions = model.transform(
        with_rates(campaigns, ["save_rate"])
    ).withColumnRenamed("ite", "predicted_lift_score")
    treatment = col(labels.treatment)
    observed = finite_or_default(outcome)
    imputed_effect = when(treatment == 1, observed - col("mu_0")).when(
        treatment == 0, col("mu_1") - observed
    )
    ranking_input = predictions.select(
        "track_id",
        "mu_0",
        "mu_1",
        coalesce(imputed_effect, "predicted_lift_score").alias("observed_lift"),
        *RANKING_FEATURES.allowed_in(predictions.columns).names,
    )
    return train_rankers(
        ranking_input,
        output_dir,
        "pairwise",
        ranker_settings,
        label="observed_lift",
        others=(),
    )


def compare_rankers(
    examples: DataFrame, settings: ModelSettings = RANKER_SETTINGS
) -> DataFrame:
    """Compute ranking metrics for each ranker and the predicted lift baseline.

    Uses the holdout rows from ``build_ranking_examples``, since training metrics would overestimate performance.
    """
    holdout = examples.filter("is_test")
    scores_by_ranker = {
        name: ranker.transform(holdout)
        for name, ranker in fit_rankers(
            examples.filter("NOT is_test"), RANKERS, settings
        ).items()
    }
    scores_by_ranker["predicted_lift"] = holdout.selectExpr(
        "*", "predicted_lift_score AS ranking_score"
    )
    score_dfs = [
        scores.select(
            lit(name).alias("ranker"), "track_id", "relevance", "ranking_score"
        )
        for name, scores in scores_by_ranker.items()
    ]
    return compute_ranking_metrics(
        materialize(reduce(DataFrame.unionByName, score_dfs)),
        "ranking_score",
        by=["ranker"],
    )
