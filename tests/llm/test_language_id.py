import numpy as np
import pytest
from tracklift.llm import gru
from tracklift.llm.language_id import MAX_LANGUAGES, fit_language_model


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: value.astype(np.float64)
        for name, value in gru.init_parameters(3, 4, rng).items()
    }
    windows = rng.integers(97, 101, (9, 5), dtype=np.uint8)
    labels = rng.integers(3, size=5)
    windows[6:, 0] = gru.PADDING

    def compute_loss(overrides: dict) -> float:
        label_probs = gru.predict_position_probabilities(
            parameters | overrides, windows
        )[:, labels, np.arange(5)]
        return -np.log(label_probs[windows != gru.PADDING]).mean()

    for name, gradient in gru.compute_gradients(parameters, windows, labels).items():
        epsilon = rng.normal(0, 1e-6, gradient.shape)
        loss_diff = compute_loss({name: parameters[name] + epsilon}) - compute_loss(
            {name: parameters[name] - epsilon}
        )
        assert loss_diff == pytest.approx(
            2 * (gradient * epsilon).sum(), rel=1e-4, abs=0
        ), name


def test_position_probabilities_use_bidirectional_context():
    parameters = gru.init_parameters(2, 4, np.random.default_rng(0))
    windows = np.frombuffer(b"abc" + b"xbc" + b"abx", np.uint8).reshape(3, 3).T

    assert len(set(gru.predict_position_probabilities(parameters, windows)[1, 0])) == 3


def test_fit_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="distinct values"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "'a' AS text", "string(id) AS lang"
            )
        )
