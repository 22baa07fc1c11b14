"""Base regressors used by the lift models and rankers."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tracklift.execution import in_background
from tracklift.models.encoding import FEATURES_COLUMN, get_num_features
from tracklift.models.spark_ml import strip_training_summary

# Each base estimator is a sequence of stages, each fitted to the residuals of the preceding stages.
ESTIMATORS = {
    "linear_boosted_trees": ("linear", "boosted_trees"),
    "boosted_trees": ("boosted_trees",),
    "random_forest": ("random_forest",),
    "linear": ("linear",),
}

# Minimal L2 regularization to keep the fit solvable with collinear features, such as a full one-hot encoding.
_RIDGE_REG_PARAM = 1e-3

# The normal equation solver takes one pass but needs memory quadratic in the feature count. Above this, use L-BFGS.
MAX_NORMAL_SOLVER_FEATURES = 1024

_COLUMN_PARAMS = {
    "featuresCol": FEATURES_COLUMN,
    "labelCol": "label",
    "weightCol": "weight",
    "predictionCol": "_prediction",
}


@dataclass(frozen=True)
class ModelSettings:
    """Estimator type and hyperparameters of a base regressor.

    Each level of each tree requires a pass over the training data. The default estimator captures the overall trend
    in one linear pass, so only a few trees are needed to fit the residuals.

    Two optional scoring safeguards are saved with the model and disabled by default. ``clamp_to_training`` clips
    numeric features to their training range, which prevents linear stages from extrapolating. ``mask_invalid`` treats
    a candidate's numeric values as missing if they are outside their valid range.
    """

    estimator: str = "linear_boosted_trees"
    trees: int = 6
    depth: int = 4
    learning_rate: float = 0.4
    min_leaf_rows: int = 20
    bins: int = 64
    seed: int = 42
    clamp_to_training: bool = False
    mask_invalid: bool = False

    def __post_init__(self):
        if self.estimator not in ESTIMATORS:
            raise ValueError(
                f"Unknown base estimator {self.estimator!r}; choose from {', '.join(ESTIMATORS)}"
            )
        if self.trees < 1 or self.depth < 1 or not 0 < self.learning_rate <= 1:
            raise ValueError(
                "trees and depth must be at least 1, and learning_rate above 0 and at most 1"
            )


# Boosted trees without a linear stage, for models that are interpreted by inspecting their splits.
TREES_ONLY_SETTINGS = ModelSettings("boosted_trees", trees=10)

# Full-size models, for when accuracy matters more than training time.
FULL_LIFT_SETTINGS = ModelSettings(
    "boosted_trees", trees=400, depth=8, learning_rate=0.05
)
FULL_RANKER_SETTINGS = ModelSettings(
    "boosted_trees", trees=300, depth=6, learning_rate=0.05
)


@dataclass(frozen=True)
class Regressor:
    """An additive ensemble of fitted Spark ML models. Predicts 0 if it has no stages."""

    stages: tuple[Model, ...] = ()

    # Per-feature reduction in squared error from the linear stage. Trees store their gains in their nodes.
    linear_gains: tuple[float, ...] = ()

    def predict(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        df = encoded_df
        prediction_sum = col("_prediction")
        for stage in self.stages:
            df = (
                stage.transform(df)
                .withColumn(output_col, prediction_sum)
                .drop("_prediction")
            )
            prediction_sum = col(output_col) + col("_prediction")
        return df if self.stages else df.withColumn(output_col, lit(0.0))


def fit_stage(examples: DataFrame, stage_type: str, settings: ModelSettings) -> Model:
    """Fit one Spark ML model on the ``FEATURES_COLUMN``, ``label`` and ``weight`` columns."""
    if stage_type != "linear":
        # Cast to float so that run-to-run rounding noise in computed labels does not break ties between splits.
        examples = examples.withColumns(
            {name: col(name).cast("float") for name in ("label", "weight")}
        )
    return strip_training_summary(
        examples.sparkSession,
        _build_estimator(stage_type, settings, get_num_features(examples)).fit(
            examples
        ),
    )


def _build_estimator(
    stage_type: str, settings: ModelSettings, num_features: int
) -> Estimator:
    if stage_type == "linear" and num_features <= MAX_NORMAL_SOLVER_FEATURES:
        return GeneralizedLinearRegression(regParam=_RIDGE_REG_PARAM, **_COLUMN_PARAMS)
    if stage_type == "linear":
        return LinearRegression(
            regParam=_RIDGE_REG_PARAM,
            solver="l-bfgs",
            maxIter=1000,
            tol=1e-9,
            **_COLUMN_PARAMS,
        )
    tree_params = {
        "maxDepth": settings.depth,
        "minInstancesPerNode": settings.min_leaf_rows,
        "maxBins": settings.bins,
        "seed": settings.seed,
        **_COLUMN_PARAMS,
    }
    if stage_type == "tree":
        return DecisionTreeRegressor(**tree_params)
    if stage_type == "random_forest":
        return RandomForestRegressor(
            numTrees=settings.trees, featureSubsetStrategy="0.6", **tree_params
        )
    # Halve the step size: Spark boosts on the gradient of the squared error, which is twice the residual.
    return GBTRegressor(
        maxIter=settings.trees, stepSize=settings.learning_rate / 2, **tree_params
    )


def fit_regressor(
    encoded_df: DataFrame,
    label: Column,
    settings: ModelSettings,
    weight: Column | None = None,
) -> Regressor:
    """Fit the estimator configured in ``settings`` to ``label`` using weighted least squares."""
    weight = lit(1.0) if weight is None else weight
    train_df = encoded_df.select(
        FEATURES_COLUMN, label.cast("double").alias("label"), weight.alias("weight")
    )
    first_stage, *remaining_stages = ESTIMATORS[settings.estimator]
    with in_background(encoded_df.sparkSession) as submit:
        products_future = (
            submit(_compute_centred_cross_products, train_df)
            if first_stage == "linear"
            else None
        )
        models, residuals_df = [fit_stage(train_df, first_stage, settings)], train_df
        for stage in remaining_stages:
            residuals_df = (
                models[-1]
                .transform(residuals_df)
                .selectExpr(FEATURES_COLUMN, "label - _prediction AS label", "weight")
            )
            models.append(fit_stage(residuals_df, stage, settings))
    return Regressor(
        tuple(models),
        (
            _compute_linear_importances(models[0], products_future.result())
            if products_future
            else ()
        ),
    )


def _compute_centred_cross_products(examples: DataFrame) -> np.ndarray:
    """Return the weighted sum of each feature multiplied by the mean-centred label."""
    label, weight = col("label"), col("weight")
    # Spark only sums vectors with positive weights, so sum the label's positive and negative parts separately.
    factors = (lit(1.0), 1 + greatest(label, lit(0.0)), 1 + greatest(-label, lit(0.0)))
    sum_exprs = [
        Summarizer.sum(col(FEATURES_COLUMN), weight * factor) for factor in factors
    ]
    base_sum, pos_sum, neg_sum, label_mean = examples.agg(
        *sum_exprs, F.sum(weight * label) / F.sum(weight)
    ).first()
    return pos_sum.toArray() - neg_sum.toArray() - label_mean * base_sum.toArray()


def _compute_linear_importances(
    linear_model: Model, cross_products: np.ndarray
) -> tuple[float, ...]:
    """Share out the squared error that a least-squares fit removes, by coefficient times covariance (Pratt, 1987).

    A feature that only corrects for another has a negative term. It gets nothing, and the others share the total.
    """
    terms = linear_model.coefficients.toArray() * cross_products
    clipped_terms = np.maximum(terms, 0)
    return tuple(
        (clipped_terms * max(terms.sum(), 0) / (clipped_terms.sum() or 1.0)).tolist()
    )
