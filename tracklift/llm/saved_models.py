"""Save and load fitted classifiers, so that a model is fitted once and scores later crawls consistently.

Each model is a single JSON file on any file system Spark can access. Loading never executes stored code. To change a
lexicon's terms, weights or exceptions by hand, edit a copy: the file system may store a checksum of the original.
"""

import base64
from collections.abc import Mapping
from dataclasses import is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tracklift.llm.language_id import LanguageModel
from tracklift.llm.quality import Network, QualityModel
from tracklift.llm.random_indexing import WordVectors
from tracklift.llm.toxicity import ToxicityModel
from tracklift.sources import files

Classifier = LanguageModel | QualityModel | ToxicityModel

# The JSON key that stores an object's class name, and the allowlist of classes that can be deserialized.
CLASS_KEY = "$class"
CLASS_REGISTRY = {
    cls.__name__: cls
    for cls in (LanguageModel, Network, QualityModel, ToxicityModel, WordVectors)
}
ARRAY_TAG = "array"


def save_model(spark: SparkSession, model: Classifier, path: str) -> None:
    """Write ``model`` to a new file. Fail if ``path`` exists, since earlier results may depend on the model there."""
    require_new_path(spark, path)
    files.write_json(spark, path, _to_json(model))


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load a model written by ``save_model``. Its predictions are identical to the original's."""
    model = _from_json(files.read_json(spark, path))
    if not isinstance(model, Classifier):
        raise ValueError(f"{path} holds no saved classifier")
    return model


def require_new_path(spark: SparkSession, path: str) -> None:
    if files.exists(spark, path):
        raise FileExistsError(
            f"{path} exists already; save each model under a name of its own"
        )


def _to_json(value: Any) -> Any:
    if is_dataclass(value):
        return {CLASS_KEY: type(value).__name__, **_to_json(vars(value))}
    if isinstance(value, np.ndarray):
        encoded = base64.b64encode(value.tobytes()).decode()
        return {
            CLASS_KEY: ARRAY_TAG,
            "dtype": value.dtype.str,
            "shape": value.shape,
            "base64": encoded,
        }
    return (
        {name: _to_json(item) for name, item in value.items()}
        if isinstance(value, Mapping)
        else value
    )


def _from_json(value: Any) -> Any:
    if not isinstance(value, dict):
        return value
    fields = {name: _from_json(item) for name, item in value.items()}
    class_name = fields.pop(CLASS_KEY, None)
    if class_name is None:
        return fields
    if class_name == ARRAY_TAG:
        return np.frombuffer(
            base64.b64decode(fields["base64"]), fields["dtype"]
        ).reshape(fields["shape"])
    if class_name not in CLASS_REGISTRY:
        raise ValueError(f"A saved classifier cannot hold a {class_name}")
    return CLASS_REGISTRY[class_name](**fields)
