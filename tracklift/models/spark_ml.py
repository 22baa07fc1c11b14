"""Operations on fitted Spark ML models that the PySpark API does not expose."""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Row, SparkSession

from tracklift.sources import files
from tracklift.sources.scratch import new_run_folder

TreeEnsemble = GBTRegressionModel | RandomForestRegressionModel


def strip_training_summary(spark: SparkSession, model: Model) -> Model:
    """Remove a linear model's training summary in place, if present, and return the model.

    The summary references the training data and the session, and would be serialized with every scoring task.
    That serialization fails in a session that uses ``DataFrame.observe``.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def build_tree_ensemble(
    spark: SparkSession, trees: Sequence[DecisionTreeRegressionModel], weight: float
) -> GBTRegressionModel:
    """Combine ``trees`` into a standard, saveable GBT model that sums their predictions, each scaled by ``weight``."""
    java_regression = spark._jvm.org.apache.spark.ml.regression
    gateway = spark.sparkContext._gateway
    java_trees = gateway.new_array(
        java_regression.DecisionTreeRegressionModel, len(trees)
    )
    java_weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        java_trees[i], java_weights[i] = tree._java_obj, weight
    ensemble = GBTRegressionModel(
        java_regression.GBTRegressionModel(
            f"ensemble_{trees[-1].uid}", java_trees, java_weights
        )
    )
    return ensemble.setFeaturesCol(trees[0].getFeaturesCol()).setPredictionCol(
        trees[0].getPredictionCol()
    )


def read_tree_nodes(spark: SparkSession, model: TreeEnsemble) -> list[dict[int, Row]]:
    """Save the model to a temporary folder and read back each tree's nodes, keyed by node ID (0 is the root).

    Each node has a predicted ``value``, a training count ``rows`` and its split's variance ``gain``. Rows go ``left``
    if the feature at index ``slot`` is at most ``threshold``, and ``right`` otherwise. Both child IDs are -1 at a leaf.
    """
    temp_dir = new_run_folder(spark, "trees")
    files.make_temporary_folder(spark, temp_dir)
    model.write().session(spark).save(f"{temp_dir}/model")
    nodes_df = spark.read.parquet(f"{temp_dir}/model/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction AS value",
        "nodeData.impurityStats[0] AS rows",
        "nodeData.gain",
        "nodeData.split.featureIndex AS slot",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
    )
    trees = [{} for _ in model.treeWeights]
    for node in nodes_df.collect():
        trees[node.tree][node.id] = node
    return trees


def get_tree_weights(model: TreeEnsemble) -> list[float]:
    """Return each tree's effective weight. GBT models use a weighted sum, while random forests use the mean."""
    weights = model.treeWeights
    return (
        weights
        if isinstance(model, GBTRegressionModel)
        else [1 / len(weights)] * len(weights)
    )
