"""Spark ML estimator and evaluator for the lift learners, for use in pipelines and model selection."""

from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame

from tracklift.columns import CAMPAIGN_LABELS, FeatureSet, LabelColumns
from tracklift.models.learners import LiftModel, fit_learner
from tracklift.models.regressors import ModelSettings
from tracklift.operators.lift_metrics import compute_scorecard
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import get_available_columns

# Scorecard metrics available for model selection, mapped to whether larger values are better.
METRICS = {
    "qini": True,
    "uplift_at_10pct": True,
    "uplift_at_20pct": True,
    "tau_r2": True,
    "tau_mae": False,
    "tau_rmse": False,
}


class LiftEstimator(Estimator):
    """Fits a ``LiftModel``. The ``learner`` and ``settings`` params can be tuned with a parameter grid."""

    learner = Param(Params._dummy(), "learner", "name of the meta-learner")
    settings = Param(
        Params._dummy(), "settings", "kind and size of its base regressors"
    )

    def __init__(
        self,
        features: FeatureSet,
        labels: LabelColumns = CAMPAIGN_LABELS,
        learner: str = "x_learner",
        settings: ModelSettings = ModelSettings(),
    ):
        super().__init__()
        self.features = features
        self.labels = labels
        self._setDefault(learner=learner, settings=settings)

    def _fit(self, dataset: DataFrame) -> LiftModel:
        learner = self.getOrDefault(self.learner)
        settings = self.getOrDefault(self.settings)
        return fit_learner(dataset, learner, self.features, self.labels, settings)


class LiftEvaluator(Evaluator):
    """Evaluates ``ite`` predictions on one scorecard metric. The ``tau_`` metrics require a ground-truth effect."""

    def __init__(self, metric: str = "qini", labels: LabelColumns = CAMPAIGN_LABELS):
        super().__init__()
        if metric not in METRICS:
            raise ValueError(
                f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}"
            )
        self.metric = metric
        self.labels = labels

    def isLargerBetter(self) -> bool:
        return METRICS[self.metric]

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions_df = materialize(
            dataset.select(
                "track_id", "ite", *get_available_columns(dataset, self.labels.names)
            )
        )
        return (
            compute_scorecard(predictions_df, "ite", self.labels)
            .select(self.metric)
            .first()[0]
        )
