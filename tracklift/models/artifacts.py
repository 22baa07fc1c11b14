"""Model persistence: a directory of Spark ML models plus a ``model.json`` manifest.

The manifest is written last and records every model's UID, so an incomplete save cannot be loaded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession

from tracklift import __version__
from tracklift.execution import run_concurrently
from tracklift.models.encoding import VectorEncoder
from tracklift.models.regressors import ModelSettings, Regressor
from tracklift.sources import files

_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (
        GBTRegressionModel,
        GeneralizedLinearRegressionModel,
        LinearRegressionModel,
        LogisticRegressionModel,
        RandomForestRegressionModel,
    )
}


class MissingModelError(FileNotFoundError):
    """Raised when a path does not contain a complete saved model."""


@dataclass(frozen=True)
class Artifact:
    """Persisted state of a lift model or ranker: its kind, encoder, settings and each component's stages."""

    kind: str
    encoder: VectorEncoder
    settings: ModelSettings
    parts: Mapping[str, Sequence[Model]]
    linear_gains: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Artifact":
        manifest = describe_model(spark, path)

        def load_stage(component: str, index: int, stage: dict[str, str]) -> Model:
            model = (
                _MODEL_TYPES[stage["type"]]
                .read()
                .session(spark)
                .load(f"{path}/{component}/{index}")
            )
            if model.uid != stage["id"]:
                raise MissingModelError(
                    f"The model at {path} was only partly saved; train it again"
                )
            return model

        def load_component(component: str) -> list[Model]:
            stages = enumerate(manifest["parts"][component])
            return run_concurrently(
                spark,
                *(
                    partial(load_stage, component, index, stage)
                    for index, stage in stages
                ),
            )

        components = run_concurrently(
            spark,
            *(partial(load_component, component) for component in manifest["parts"]),
        )
        # Settings that exist only in earlier versions are safe to ignore, as they only affected training.
        known_settings = manifest["settings"].keys() & {
            setting.name for setting in fields(ModelSettings)
        }
        return cls(
            manifest["kind"],
            VectorEncoder.from_document(manifest["encoding"]),
            ModelSettings(
                **{name: manifest["settings"][name] for name in known_settings}
            ),
            dict(zip(manifest["parts"], components)),
            manifest.get("linear_gains", {}),
        )

    def regressor(self, component: str) -> Regressor:
        return Regressor(
            tuple(self.parts[component]), tuple(self.linear_gains.get(component, ()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_tasks = [
            partial(
                stage.write().session(spark).overwrite().save,
                f"{path}/{component}/{index}",
            )
            for component, stages in self.parts.items()
            for index, stage in enumerate(stages)
        ]
        run_concurrently(spark, *save_tasks)
        manifest = {
            "kind": self.kind,
            "version": __version__,
            "feature_columns": self.encoder.columns,
            "settings": asdict(self.settings),
            "encoding": asdict(self.encoder),
            "parts": {
                component: [
                    {"type": type(stage).__name__, "id": stage.uid} for stage in stages
                ]
                for component, stages in self.parts.items()
            },
            "linear_gains": self.linear_gains,
        }
        files.write_json(spark, f"{path}/model.json", manifest)


def describe_model(spark: SparkSession, path: str) -> dict:
    """Read the manifest (kind, version, features and settings) at ``path`` without loading the model."""
    try:
        return files.read_json(spark, f"{path}/model.json")
    except FileNotFoundError:
        raise MissingModelError(
            f"No trained model at {path}; run a training job first"
        ) from None
