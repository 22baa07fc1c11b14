"""Text quality classifier: a two-layer network over pooled word vectors, calibrated by temperature scaling.

The word vectors are learned unsupervised from all documents. Only the small network is fitted on a sample.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklift.llm.blocks import apply_block_udf, expand_struct
from tracklift.llm.corpus import sanitize_text
from tracklift.llm.random_indexing import WordVectors, fit_word_vectors
from tracklift.llm.training import Adam, Parameters, sample_labelled_texts, sigmoid

# One in this many labelled rows is held out of training and used for calibration.
CALIBRATION_ONE_IN = 5
TEMPERATURES = np.geomspace(1 / 16, 64, 401)

FIT_STEPS = 1_500
BATCH_SIZE = 256
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Network:
    """MLP with centred and scaled inputs, one ReLU hidden layer and a temperature-scaled output logit."""

    means: np.ndarray
    scale: float
    parameters: Parameters
    temperature: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            _forward(self.parameters, (features - self.means) / self.scale)[1]
            / self.temperature
        )


@dataclass(frozen=True)
class QualityModel:
    word_vectors: WordVectors
    network: Network | None

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column: the probability that ``text`` has label 1, or 0.5 if fitted without labels.

        Null or empty text is scored as an all-zero feature vector.
        """
        return expand_struct(
            documents, apply_block_udf(self._score, "score DOUBLE", sanitize_text())
        )

    def _score(self, texts: pa.Array) -> dict:
        if self.network is None:
            return {"score": np.full(len(texts), 0.5)}
        return {"score": self.network.probabilities(self.word_vectors.pool(texts))}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Build word vectors from all ``documents``, and fit the network on at most ``max_rows`` labelled ones."""
    word_vectors = fit_word_vectors(documents, seed=seed)

    def extract_features(texts: pa.Array) -> dict:
        return {"features": list(word_vectors.pool(texts))}

    features = apply_block_udf(extract_features, "features ARRAY<DOUBLE>", "text")
    sample = expand_struct(
        sample_labelled_texts(documents, labels, label, max_rows), features
    )
    examples = sample.drop("text").toArrow().sort_by("doc_id")
    if not examples.num_rows:
        return QualityModel(word_vectors, None)
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(examples.num_rows, -1)
    )
    return QualityModel(
        word_vectors,
        fit_network(feature_matrix, examples["label"].to_numpy(), hidden_units, seed),
    )


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    rng = np.random.default_rng(seed)
    calibration_idx, train_idx = np.split(
        rng.permutation(len(labels)), [len(labels) // CALIBRATION_ONE_IN]
    )
    # The features share a unit, so use one scale. Per-feature scaling would amplify those that are mostly noise.
    means = features[train_idx].mean(axis=0)
    scale = float(features[train_idx].std(axis=0).max()) + 1e-3
    inputs = (features - means) / scale
    parameters = {
        "hidden": rng.normal(
            0, 0.3 / np.sqrt(inputs.shape[1]), (inputs.shape[1], hidden_units)
        ),
        "hidden_bias": np.zeros(hidden_units),
        "output": rng.normal(0, 1 / np.sqrt(hidden_units), hidden_units),
        "output_bias": np.zeros(1),
    }
    optimizer = Adam(parameters, rate=0.01, steps=FIT_STEPS)
    for _ in range(FIT_STEPS):
        batch_idx = rng.choice(train_idx, BATCH_SIZE)
        optimizer.step(
            _compute_gradients(parameters, inputs[batch_idx], labels[batch_idx])
        )
    temperature = fit_temperature(
        _forward(parameters, inputs[calibration_idx])[1], labels[calibration_idx]
    )
    return Network(means, scale, parameters, temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy (Guo et al., 2017), or 1 for empty input.

    Labels are Laplace-smoothed per class so that a small calibration set cannot produce overconfident predictions.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _forward(
    parameters: Parameters, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ parameters["hidden"] + parameters["hidden_bias"], 0)
    return hidden, hidden @ parameters["output"] + parameters["output_bias"]


def _compute_gradients(
    parameters: Parameters, inputs: np.ndarray, labels: np.ndarray
) -> Parameters:
    hidden, logits = _forward(parameters, inputs)
    grad_logits = (sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, parameters["output"]) * (hidden > 0)
    return {
        "hidden": inputs.T @ grad_hidden + WEIGHT_DECAY * parameters["hidden"],
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ hidden + WEIGHT_DECAY * parameters["output"],
        "output_bias": grad_logits.sum(keepdims=True),
    }
