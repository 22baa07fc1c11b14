"""Meta-learners that estimate each track's lift from campaigns in which only one outcome per track is observed.

Each learner combines named component models, each a Spark ML regressor or classifier. Components shared by several
learners are fitted once, and independent components are fitted concurrently.
"""

import logging
from abc import abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, greatest, lit, when

from tracklift.columns import CAMPAIGN_LABELS, FeatureSet, LabelColumns
from tracklift.execution import cached, in_background, run_concurrently
from tracklift.functions.arms import (
    MIN_ARM_ROWS,
    propensity_weighted_effect,
    has_treatment_and_outcome,
    residual_effect,
)
from tracklift.functions.numeric import finite_or_default
from tracklift.models.artifacts import Artifact
from tracklift.models.encoding import FEATURES_COLUMN, VectorEncoder, assemble_features
from tracklift.models.propensity import (
    WEIGHTING_TOLERANCE,
    PropensityModel,
    fit_propensity,
)
from tracklift.models.regressors import ModelSettings, Regressor, fit_regressor
from tracklift.models.training_data import encoded_for_training
from tracklift.operators.features import build_training_set

log = logging.getLogger(__name__)

ComponentModel = Regressor | PropensityModel

# The R-learner's targets are very noisy, so only its effect model is limited to half the trees and this depth.
MAX_RESIDUAL_EFFECT_DEPTH = 6

_TRAINING_LABELS = replace(CAMPAIGN_LABELS, treatment="treatment", outcome="outcome")


class LiftModel(Model):
    """Base class for fitted meta-learners.

    ``transform`` adds the expected outcomes ``mu_0`` (unpromoted) and ``mu_1`` (promoted) and their difference ``ite``.
    Predictions are always finite and depend only on the row's own features, so streaming DataFrames are supported.
    """

    learner: ClassVar[str]

    # Component names in dependency order: each follows the components it is trained from.
    part_names: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        encoder: VectorEncoder,
        settings: ModelSettings,
        parts: Mapping[str, ComponentModel],
    ):
        super().__init__()
        self.encoder = encoder
        self.settings = settings
        self.parts = {name: parts[name] for name in self.part_names}

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LiftModel":
        artifact = Artifact.load(spark, path)
        validate_learner(artifact.kind)
        components = {
            name: (
                PropensityModel(tuple(stages))
                if name == "propensity"
                else artifact.regressor(name)
            )
            for name, stages in artifact.parts.items()
        }
        return LEARNERS[artifact.kind](artifact.encoder, artifact.settings, components)

    def save(self, spark: SparkSession, path: str) -> None:
        stages = {name: component.stages for name, component in self.parts.items()}
        gains = {
            name: regressor.linear_gains for name, regressor in self.regressors.items()
        }
        Artifact(self.learner, self.encoder, self.settings, stages, gains).save(
            spark, path
        )

    @property
    def regressors(self) -> dict[str, Regressor]:
        """The components that predict an outcome or a treatment effect."""
        return {
            name: component
            for name, component in self.parts.items()
            if isinstance(component, Regressor)
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._predict(self.encoder.transform(dataset)).drop(FEATURES_COLUMN)

    @abstractmethod
    def _predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the learner's prediction columns to a DataFrame that already has feature vectors."""


class TLearnerModel(LiftModel):
    """T-learner: one outcome model per arm. The lift is the difference between their predictions."""

    learner = "t_learner"
    part_names = ("control", "treated")

    def _predict(self, encoded_df: DataFrame) -> DataFrame:
        df = _predict_outcome(self.parts["control"], encoded_df, "mu_0")
        df = _predict_outcome(self.parts["treated"], df, "mu_1")
        return df.withColumn("ite", col("mu_1") - col("mu_0"))


class SLearnerModel(LiftModel):
    """S-learner: one outcome model with treatment as a feature. The lift is its treated minus control prediction."""

    learner = "s_learner"
    part_names = ("pooled",)

    def _predict(self, encoded_df: DataFrame) -> DataFrame:
        df = encoded_df.withColumnRenamed(FEATURES_COLUMN, "_track")
        for arm in (0, 1):
            arm_df = _with_treatment_interactions(
                df, "_track", len(self.encoder.slots), lit(arm)
            )
            df = _predict_outcome(self.parts["pooled"], arm_df, f"mu_{arm}")
        return df.drop("_track").withColumn("ite", col("mu_1") - col("mu_0"))


class XLearnerModel(LiftModel):
    """X-learner: blends per-arm effects imputed with the other arm's outcome model (Kuenzel et al., 2019).

    The best choice for a small treated arm. Also adds the per-arm effects ``tau_0`` and ``tau_1``, and ``propensity``.
    """

    learner = "x_learner"
    part_names = (
        "control",
        "treated",
        "propensity",
        "control_effect",
        "treated_effect",
    )

    def _predict(self, encoded_df: DataFrame) -> DataFrame:
        df = _predict_outcome(self.parts["control"], encoded_df, "mu_0")
        df = self.parts["control_effect"].predict(df, "tau_0")
        df = self.parts["treated_effect"].predict(df, "tau_1")
        df = self.parts["propensity"].predict(df, "propensity")
        df = df.withColumn(
            "ite", propensity_weighted_effect("propensity", "tau_1", "tau_0")
        )
        return df.withColumn("mu_1", col("mu_0") + col("ite"))


class RLearnerModel(LiftModel):
    """R-learner: learns the effect from the residuals of outcome and propensity models (Nie and Wager, 2021).

    Also adds ``outcome_pred``, ``propensity`` and ``tau``, the raw effect before ``mu_1`` is clipped at zero.
    """

    learner = "r_learner"
    part_names = ("control", "marginal", "propensity", "residual_effect")

    def _predict(self, encoded_df: DataFrame) -> DataFrame:
        df = _predict_outcome(self.parts["control"], encoded_df, "mu_0")
        df = self.parts["marginal"].predict(df, "outcome_pred")
        df = self.parts["propensity"].predict(df, "propensity")
        df = self.parts["residual_effect"].predict(df, "tau")
        df = df.withColumn("mu_1", greatest(col("mu_0") + col("tau"), lit(0.0)))
        return df.withColumn("ite", col("mu_1") - col("mu_0"))


LEARNERS = {
    model.learner: model
    for model in (TLearnerModel, SLearnerModel, XLearnerModel, RLearnerModel)
}


def validate_learner(name: str, choices: Collection[str] = LEARNERS) -> None:
    if name not in choices:
        raise ValueError(f"Unknown learner {name!r}; choose from {', '.join(choices)}")


def fit_learner(
    rows: DataFrame,
    learner: str,
    features: FeatureSet,
    labels: LabelColumns = CAMPAIGN_LABELS,
    settings: ModelSettings = ModelSettings(),
) -> LiftModel:
    return fit_learners(rows, [learner], features, labels, settings)[learner]


def fit_learners(
    rows: DataFrame,
    learners: Sequence[str],
    features: FeatureSet,
    labels: LabelColumns = CAMPAIGN_LABELS,
    settings: ModelSettings = ModelSettings(),
) -> dict[str, LiftModel]:
    """Fit the encoder and all ``learners`` on the rows that have a 0/1 treatment and an outcome.

    Latent columns and features absent from ``rows`` are excluded. Rows with missing feature values are kept.
    """
    for learner in learners:
        validate_learner(learner)
    spark = rows.sparkSession
    train_df = build_training_set(rows, features, labels).filter(
        finite_or_default("outcome").isNotNull()
    )
    (control_count, treated_count), encoder = run_concurrently(
        spark,
        train_df.selectExpr("count_if(treatment = 0)", "count_if(treatment = 1)").first,
        lambda: VectorEncoder.fit(
            train_df, features.allowed_in(rows.columns), settings.clamp_to_training
        ),
    )
    if min(control_count, treated_count) < MIN_ARM_ROWS:
        raise ValueError(
            f"Each arm needs at least {MIN_ARM_ROWS} training rows; "
            f"there are {treated_count} promoted and {control_count} unpromoted"
        )
    log.info(
        "Fitting %s on %d promoted and %d unpromoted rows",
        ", ".join(learners),
        treated_count,
        control_count,
    )

    row_count = control_count + treated_count
    futures = {}
    with (
        encoded_for_training(
            train_df, row_count, encoder, ["treatment", "outcome"], ["treatment"]
        ) as encoded_df,
        in_background(spark) as submit,
    ):
        fit_functions = _ComponentTrainer(
            encoded_df, row_count, len(encoder.slots), settings, futures
        ).recipes()
        for name in dict.fromkeys(
            component
            for learner in learners
            for component in LEARNERS[learner].part_names
        ):
            futures[name] = submit(fit_functions[name])
    components = {name: future.result() for name, future in futures.items()}
    return {
        learner: LEARNERS[learner](encoder, settings, components)
        for learner in learners
    }


def with_r_learner_targets(
    scored_df: DataFrame, labels: LabelColumns = CAMPAIGN_LABELS
) -> DataFrame:
    """Add the ``pseudo_effect`` target and sample ``weight`` to R-learner predictions; null on unlabeled rows."""
    effect, weight = residual_effect(labels, "outcome_pred", "propensity")
    is_labeled = has_treatment_and_outcome(labels)
    return scored_df.withColumns(
        {"pseudo_effect": when(is_labeled, effect), "weight": when(is_labeled, weight)}
    )


@dataclass(frozen=True)
class _ComponentTrainer:
    """Fits individual components. Effect models block on their dependencies' futures in ``started``."""

    encoded: DataFrame
    row_count: int
    width: int
    settings: ModelSettings
    started: Mapping[str, Future]

    def recipes(self) -> dict[str, Callable[[], ComponentModel]]:
        outcome = col("outcome")
        counterfactual = col("counterfactual")
        return {
            "control": partial(self.outcome, self.arm(0)),
            "treated": partial(self.outcome, self.arm(1)),
            "marginal": partial(self.outcome, self.encoded),
            "pooled": self.pooled_outcome,
            "propensity": partial(
                fit_propensity,
                self.encoded,
                "treatment",
                self.row_count,
                WEIGHTING_TOLERANCE,
            ),
            "control_effect": partial(
                self.imputed_effect, 0, "treated", counterfactual - outcome
            ),
            "treated_effect": partial(
                self.imputed_effect, 1, "control", outcome - counterfactual
            ),
            "residual_effect": self.effect_from_residuals,
        }

    def arm(self, treatment: int) -> DataFrame:
        return self.encoded.filter(col("treatment") == treatment)

    def outcome(self, rows: DataFrame) -> Regressor:
        return fit_regressor(rows, col("outcome"), self.settings)

    def pooled_outcome(self) -> Regressor:
        return self.outcome(
            _with_treatment_interactions(
                self.encoded, FEATURES_COLUMN, self.width, col("treatment")
            )
        )

    def imputed_effect(
        self, treatment: int, other_arm: str, effect: Column
    ) -> Regressor:
        df = _predict_outcome(
            self.started[other_arm].result(), self.arm(treatment), "counterfactual"
        )
        # Cache the labels: boosting makes several passes, and each would otherwise rerun the other arm's model.
        with cached(df.select(FEATURES_COLUMN, effect.alias("effect"))) as imputed_df:
            return fit_regressor(imputed_df, col("effect"), self.settings)

    def effect_from_residuals(self) -> Regressor:
        df = self.started["marginal"].result().predict(self.encoded, "expected")
        df = self.started["propensity"].result().predict(df, "propensity")
        effect, weight = residual_effect(_TRAINING_LABELS, "expected", "propensity")
        num_trees = max(self.settings.trees // 2, 1)
        max_depth = min(self.settings.depth, MAX_RESIDUAL_EFFECT_DEPTH)
        return fit_regressor(
            df, effect, replace(self.settings, trees=num_trees, depth=max_depth), weight
        )


def _predict_outcome(
    regressor: Regressor, encoded_df: DataFrame, output_col: str
) -> DataFrame:
    return regressor.predict(encoded_df, output_col).withColumn(
        output_col, greatest(output_col, lit(0.0))
    )


def _with_treatment_interactions(
    rows: DataFrame, vector_col: str, width: int, treatment: Column
) -> DataFrame:
    """Assemble ``FEATURES_COLUMN`` from ``vector_col``, the treatment, and their interaction terms.

    Without the interaction terms, a linear stage would predict the same lift for every track.
    """
    zeros = array_to_vector(array_repeat(lit(0.0), width))
    interactions = when(treatment == 1, col(vector_col)).otherwise(zeros)
    df = rows.withColumns({"_arm": treatment.cast("int"), "_product": interactions})
    return assemble_features(
        df, {vector_col: width, "_arm": 1, "_product": width}
    ).drop("_arm", "_product")
