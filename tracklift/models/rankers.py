"""Second-stage learning-to-rank models that order tracks by relevance.

``pairwise``
    Boosting with a logistic loss over all (relevant, irrelevant) track pairs in each list.
``lambdamart``
    The pairwise loss, with each pair weighted by the change in nDCG from swapping its tracks (Burges, 2010).
``pointwise``
    Regression on each track's binary relevance label.

All pairs are used, without sampling, capping or materializing them; see the ``pair_gradients`` module.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    struct,
    to_json,
)

from tracklift.columns import RANKING_FEATURES
from tracklift.execution import cached, run_concurrently
from tracklift.functions.numeric import coalesce_zero
from tracklift.models.artifacts import Artifact
from tracklift.models.encoding import FEATURES_COLUMN, VectorEncoder
from tracklift.models.pair_gradients import (
    LEVEL_COUNT,
    LEVELS_PER_UNIT,
    SCORE_LIMIT,
    compute_newton_steps,
)
from tracklift.models.regressors import (
    ESTIMATORS,
    ModelSettings,
    Regressor,
    fit_regressor,
    fit_stage,
)
from tracklift.models.spark_ml import build_tree_ensemble
from tracklift.models.training_data import encoded_for_training, repartition_and_sort
from tracklift.operators.features import ranking_feature_exprs, build_ranking_matrix
from tracklift.sources.scratch import materialize

RANKERS = ("pairwise", "lambdamart", "pointwise")

RANKER_SETTINGS = ModelSettings(trees=4)

# Broadcast threshold for the gradient table, in total rows. Each list has at most two rows per score level.
MAX_BROADCAST_GRADIENTS = 1_000_000

# Each boosting round's cached scores depend on the previous round's. Checkpoint at this interval to truncate lineage.
TREES_PER_CHECKPOINT = 10

_TRAINING_COLUMNS = ("track_id", "list_name", "relevance")


@dataclass(frozen=True)
class Ranker:
    """A fitted ranker."""

    kind: str
    encoder: VectorEncoder
    settings: ModelSettings
    regressor: Regressor

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ranker":
        artifact = Artifact.load(spark, path)
        validate_ranker(artifact.kind)
        return cls(
            artifact.kind,
            artifact.encoder,
            artifact.settings,
            artifact.regressor("score"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Artifact(
            self.kind, self.encoder, self.settings, {"score": self.regressor.stages}
        ).save(spark, path)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``ranking_score``, computed only from each row's own features. Higher is better."""
        encoded_df = self.encoder.transform(rows, ranking_feature_exprs(rows.columns))
        return self.regressor.predict(encoded_df, "ranking_score").drop(FEATURES_COLUMN)


def validate_ranker(name: str) -> None:
    if name not in RANKERS:
        raise ValueError(f"Unknown ranker {name!r}; choose from {', '.join(RANKERS)}")


def fit_ranker(
    labelled_df: DataFrame,
    kind: str,
    settings: ModelSettings = RANKER_SETTINGS,
    by: Sequence[str] = (),
) -> Ranker:
    return fit_rankers(labelled_df, [kind], settings, by)[kind]


def fit_rankers(
    labelled_df: DataFrame,
    kinds: Sequence[str],
    settings: ModelSettings = RANKER_SETTINGS,
    by: Sequence[str] = (),
) -> dict[str, Ranker]:
    """Fit rankers on rows with a binary ``relevance`` label, using the features from ``build_ranking_matrix``.

    The ``by`` columns group rows into lists, and pairs are formed within each list. By default, all rows form one list.
    """
    for kind in kinds:
        validate_ranker(kind)
    spark = labelled_df.sparkSession
    list_name = to_json(struct(*by)) if by else lit("")
    keyed_df = labelled_df.withColumns(
        {"list_name": list_name, "relevance": col("relevance").cast("int")}
    )
    train_df = build_ranking_matrix(keyed_df, keep=_TRAINING_COLUMNS)
    lists_df = train_df.groupBy("list_name").agg(
        count("*").alias("size"), F.sum("relevance").alias("relevant")
    )
    (row_count, list_count, mixed_list_count), encoder = run_concurrently(
        spark,
        lists_df.selectExpr(
            "coalesce(sum(size), 0)",
            "count(*)",
            "count_if(relevant > 0 AND relevant < size)",
        ).first,
        lambda: VectorEncoder.fit(
            train_df,
            RANKING_FEATURES.allowed_in(train_df.columns),
            settings.clamp_to_training,
        ),
    )

    with encoded_for_training(
        train_df, row_count, encoder, _TRAINING_COLUMNS
    ) as encoded_df:

        def fit(kind: str) -> Regressor:
            if kind == "pointwise":
                return (
                    fit_regressor(encoded_df, col("relevance"), settings)
                    if row_count
                    else Regressor()
                )
            booster = _PairwiseBooster(
                settings, kind == "lambdamart", row_count, list_count
            )
            return booster.fit(encoded_df) if mixed_list_count else Regressor()

        regressors = run_concurrently(spark, *(partial(fit, kind) for kind in kinds))
    return {
        kind: Ranker(kind, encoder, settings, regressor)
        for kind, regressor in zip(kinds, regressors)
    }


@dataclass(frozen=True)
class _PairwiseBooster:
    """Newton boosting on a pairwise loss. Each stage fits a Spark ML regressor to the per-track Newton steps."""

    settings: ModelSettings
    by_ndcg: bool
    row_count: int
    list_count: int

    def fit(self, encoded_df: DataFrame) -> Regressor:
        stage_types = ESTIMATORS[self.settings.estimator]
        if "random_forest" in stage_types:
            raise ValueError(
                "A random forest cannot be boosted on pairs; use it with the pointwise ranker"
            )
        stages = []
        if "linear" in stage_types:
            stages.append(
                self._fit_step("linear", encoded_df.withColumn("score", lit(0.0)))
            )
        if "boosted_trees" in stage_types:
            stages.append(
                self._fit_trees(Regressor(tuple(stages)).predict(encoded_df, "score"))
            )
        return Regressor(tuple(stages))

    def _fit_trees(self, scored: DataFrame) -> Model:
        """Fit the tree ensemble, updating a running score so that each tree is evaluated only once."""
        learning_rate = self.settings.learning_rate
        trees = []
        previous_df = current_df = scored
        try:
            for i in range(self.settings.trees):
                previous_df, current_df = current_df, (
                    scored.persist()
                    if i % TREES_PER_CHECKPOINT
                    else scored.checkpoint()
                )
                trees.append(self._fit_step("tree", current_df))
                previous_df.unpersist()
                predictions_df = Regressor((trees[-1],)).predict(current_df, "step")
                scored = predictions_df.withColumn(
                    "score", col("score") + learning_rate * col("step")
                ).drop("step")
        finally:
            current_df.unpersist()
            previous_df.unpersist()
        return build_tree_ensemble(scored.sparkSession, trees, learning_rate)

    def _fit_step(self, stage_type: str, scored: DataFrame) -> Model:
        join_keys = ["list_name", "level", "relevance"]
        clipped_score = least(greatest("score", lit(-SCORE_LIMIT)), lit(SCORE_LIMIT))
        # Keep the level non-nullable, or the join would evaluate the model an extra time just to filter out null keys.
        binned_df = scored.withColumn(
            "level", coalesce_zero(rint(clipped_score * LEVELS_PER_UNIT).cast("int"))
        )
        by_ndcg = self.by_ndcg
        steps_df = (
            binned_df.groupBy(join_keys)
            .agg(count("*").alias("tracks"))
            .groupBy("list_name")
            .applyInArrow(
                lambda histogram: compute_newton_steps(histogram, by_ndcg),
                "list_name STRING, level INT, relevance INT, tracks BIGINT, label DOUBLE, weight DOUBLE",
            )
            .filter("weight > 0")
        )
        step_count = min(2 * LEVEL_COUNT * self.list_count, self.row_count)
        if step_count > MAX_BROADCAST_GRADIENTS:
            steps_df = materialize(steps_df)
            step_count = steps_df.count()
        if step_count <= MAX_BROADCAST_GRADIENTS:
            targets_df = binned_df.join(broadcast(steps_df), join_keys)
        else:
            targets_df = repartition_and_sort(
                binned_df.join(steps_df, join_keys), self.row_count
            )
        with cached(targets_df.select(FEATURES_COLUMN, "label", "weight")) as train_df:
            return fit_stage(train_df, stage_type, self.settings)
