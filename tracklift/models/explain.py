"""Global feature importances and per-prediction Shapley attributions for outcome models."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, posexplode

from tracklift.execution import run_concurrently
from tracklift.functions.numeric import safe_divide
from tracklift.models.encoding import FEATURES_COLUMN, VectorEncoder
from tracklift.models.outcome import OutcomeModel
from tracklift.models.regressors import Regressor
from tracklift.models.shapley import AdditiveModel, Leaf, Turn
from tracklift.models.spark_ml import TreeEnsemble, get_tree_weights, read_tree_nodes
from tracklift.sources.tables import create_small_dataframe

# Display names for lift model components in reports.
PART_NAMES = {
    "treated": "treated_outcome",
    "control": "control_outcome",
    "pooled": "pooled_outcome",
    "marginal": "marginal_outcome",
}


def compute_feature_importances(
    spark: SparkSession, encoder: VectorEncoder, components: Mapping[str, Regressor]
) -> DataFrame:
    """For each ``part`` and encoded ``feature``: its share of the squared error that the part removed in training.

    The other columns are ``source_column``, ``importance`` and ``importance_rank``. No rows are read, so this works
    on a loaded model. A part that removed nothing has only zeros.
    """
    reductions = run_concurrently(
        spark,
        *(
            partial(_compute_error_reduction, spark, encoder, model)
            for model in components.values()
        )
    )
    records = []
    for name, reduction in zip(components, reductions):
        importances = (reduction / (reduction.sum() or 1.0)).round(12).tolist()
        ranked = sorted(
            zip(importances, encoder.slots, encoder.slot_columns),
            key=lambda item: (-item[0], item[1]),
        )
        records += [
            {
                "part": PART_NAMES.get(name, name),
                "feature": feature,
                "source_column": column,
                "importance": importance,
                "importance_rank": rank,
            }
            for rank, (importance, feature, column) in enumerate(ranked, 1)
        ]
    schema = "part STRING, feature STRING, source_column STRING, importance DOUBLE, importance_rank INT"
    return create_small_dataframe(spark, records, schema)


def compute_attributions(
    model: OutcomeModel, df: DataFrame, key: str = "track_id"
) -> DataFrame:
    """Compute the Shapley ``contribution`` of each input column (``feature``) to each row's ``prediction``.

    A row's contributions sum to its prediction minus ``base_value``. Trees use their training data as the baseline,
    and a linear stage uses the mean of ``df``. All rows are explained, without sampling.
    """
    columns = model.encoder.columns
    encoded_df = model.encoder.transform(df)
    explainer = _to_additive_model(model, encoded_df)

    @arrow_udf("array<double>")
    def contributions_udf(vectors: pa.Array) -> pa.Array:
        values = explainer.contributions(
            vectors.flatten().to_numpy().reshape(-1, len(explainer.players))
        )
        offsets = np.arange(0, values.size + 1, explainer.player_count, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    contributions = posexplode(
        contributions_udf(vector_to_array(FEATURES_COLUMN))
    ).alias("player", "contribution")
    return (
        model.regressor.predict(encoded_df, "prediction")
        .select(key, "prediction", contributions)
        .select(
            key,
            lit(columns)[col("player")].alias("feature"),
            "contribution",
            lit(explainer.base_value()).alias("base_value"),
            "prediction",
        )
    )


def summarize_attributions(attributions_df: DataFrame) -> DataFrame:
    """Aggregate ``compute_attributions`` output into the mean and mean absolute contribution per ``feature``.

    ``importance`` is the feature's share of the total mean absolute contribution.
    """
    total_abs_contribution = F.sum("mean_absolute_contribution").over(
        Window.partitionBy()
    )
    return (
        attributions_df.groupBy("feature")
        .agg(
            avg("contribution").alias("mean_contribution"),
            avg(F.abs("contribution")).alias("mean_absolute_contribution"),
        )
        .withColumn(
            "importance",
            safe_divide("mean_absolute_contribution", total_abs_contribution),
        )
    )


def _compute_error_reduction(
    spark: SparkSession, encoder: VectorEncoder, regressor: Regressor
) -> np.ndarray:
    """Compute the squared-error reduction per encoded feature, including its S-learner treatment interaction."""
    num_features = len(encoder.slots)
    reduction = np.zeros(2 * num_features + 1)
    reduction[: len(regressor.linear_gains)] = regressor.linear_gains
    for stage in regressor.stages:
        if not isinstance(stage, TreeEnsemble):
            if not regressor.linear_gains:
                raise ValueError(
                    "The model was saved without the figures of its linear stage; train it again"
                )
            continue
        for weight, nodes in zip(stage.treeWeights, read_tree_nodes(spark, stage)):
            # With shrinkage, a tree is fitted to twice the residual and then scaled by the learning rate.
            gain_factor = 1.0 if weight == 1 else weight * (1 - weight)
            for node in nodes.values():
                if node.left >= 0:
                    reduction[node.slot] += gain_factor * node.gain * node.rows
    return reduction[:num_features] + reduction[num_features + 1 :]


def _to_additive_model(model: OutcomeModel, encoded_df: DataFrame) -> AdditiveModel:
    encoder = model.encoder
    num_features = len(encoder.slots)
    intercept = 0.0
    coefficients = np.zeros(num_features)
    means = np.zeros(num_features)
    leaves = []
    for stage in model.regressor.stages:
        if isinstance(stage, TreeEnsemble):
            for weight, nodes in zip(
                get_tree_weights(stage), read_tree_nodes(encoded_df.sparkSession, stage)
            ):
                leaves += _iter_leaves(nodes, nodes[0], weight, ())
        else:
            intercept += stage.intercept
            coefficients += stage.coefficients.toArray()
            means = (
                encoded_df.select(Summarizer.mean(col(FEATURES_COLUMN)))
                .first()[0]
                .toArray()
            )
    column_indices = np.array(
        [encoder.columns.index(column) for column in encoder.slot_columns]
    )
    return AdditiveModel(
        len(encoder.columns),
        column_indices,
        means,
        intercept,
        coefficients,
        tuple(leaves),
    )


def _iter_leaves(
    nodes: dict[int, Row], node: Row, weight: float, path: tuple[Turn, ...]
) -> Iterator[Leaf]:
    if node.left < 0:
        yield Leaf(weight * node.value, path)
        return
    for child, is_left in ((nodes[node.left], True), (nodes[node.right], False)):
        branch = Turn(node.slot, node.threshold, is_left, child.rows / node.rows)
        yield from _iter_leaves(nodes, child, weight, (*path, branch))
