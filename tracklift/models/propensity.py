"""Propensity scores: each track's probability of being promoted, estimated by logistic regression."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unwrap_udt

from tracklift.columns import FeatureSet
from tracklift.execution import run_concurrently
from tracklift.models.encoding import FEATURES_COLUMN, VectorEncoder
from tracklift.models.spark_ml import strip_training_summary
from tracklift.models.training_data import encoded_for_training

MAX_ITERATIONS = 1000

# Lift models only use propensities as weights, so a few digits suffice; reported scores are fitted to full convergence.
# At that point the loss stops changing in double precision, which the optimizer may log as a failed line search.
WEIGHTING_TOLERANCE = 1e-4
REPORTING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PropensityModel:
    """A fitted logistic regression with the same ``stages`` and ``predict`` interface as ``Regressor``."""

    stages: tuple[LogisticRegressionModel]

    def predict(self, encoded: DataFrame, output_col: str) -> DataFrame:
        propensity = unwrap_udt("_chances")["values"][1]
        return (
            self.stages[0]
            .transform(encoded)
            .withColumn(output_col, propensity)
            .drop("_chances")
        )


def fit_propensity(
    encoded: DataFrame, treatment: str, row_count: int, tolerance: float
) -> PropensityModel:
    """Minimize the summed log loss plus an L2 penalty of half the squared weights. The intercept is not penalized."""
    estimator = LogisticRegression(
        featuresCol=FEATURES_COLUMN,
        labelCol=treatment,
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
        family="binomial",
        # Spark averages the loss, so the penalty is divided by the row count as well.
        regParam=1 / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
    )
    return PropensityModel(
        (strip_training_summary(encoded.sparkSession, estimator.fit(encoded)),)
    )


def with_propensity(df: DataFrame, features: FeatureSet, treatment: str) -> DataFrame:
    """Add ``promotion_propensity``, fitted on the rows with a 0/1 ``treatment``; null if either arm is empty."""
    train_df = df.filter(col(treatment).isin(0, 1))
    arm_sizes, encoder = run_concurrently(
        df.sparkSession,
        lambda: dict(train_df.groupBy(treatment).count().collect()),
        lambda: VectorEncoder.fit(train_df, features.allowed_in(df.columns)),
    )
    if len(arm_sizes) < 2:
        return df.withColumn("promotion_propensity", lit(None).cast("double"))
    row_count = sum(arm_sizes.values())
    with encoded_for_training(train_df, row_count, encoder, [treatment]) as encoded_df:
        model = fit_propensity(encoded_df, treatment, row_count, REPORTING_TOLERANCE)
    return model.predict(encoder.transform(df), "promotion_propensity").drop(
        FEATURES_COLUMN
    )
