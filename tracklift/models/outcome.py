"""An outcome regressor bundled with its feature encoder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracklift.columns import FeatureSet
from tracklift.execution import run_concurrently
from tracklift.functions.numeric import finite_or_default
from tracklift.models.encoding import FEATURES_COLUMN, VectorEncoder
from tracklift.models.regressors import ModelSettings, Regressor, fit_regressor
from tracklift.models.training_data import encoded_for_training


@dataclass(frozen=True)
class OutcomeModel:
    """Predicts a numeric outcome from a DataFrame's raw feature columns."""

    encoder: VectorEncoder
    regressor: Regressor

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: FeatureSet,
        outcome_col: str,
        settings: ModelSettings,
    ) -> "OutcomeModel":
        """Train on the rows with a finite ``outcome_col``. Rows with missing feature values are kept."""
        train_df = df.filter(finite_or_default(outcome_col).isNotNull())
        row_count, encoder = run_concurrently(
            df.sparkSession,
            train_df.count,
            lambda: VectorEncoder.fit(
                train_df, features.allowed_in(df.columns), settings.clamp_to_training
            ),
        )
        if not row_count:
            raise ValueError(f"No row has a value of {outcome_col} to train on")
        with encoded_for_training(
            train_df, row_count, encoder, [outcome_col]
        ) as encoded_df:
            return cls(encoder, fit_regressor(encoded_df, col(outcome_col), settings))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.regressor.predict(self.encoder.transform(df), output_col).drop(
            FEATURES_COLUMN
        )
