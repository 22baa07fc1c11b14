import random

import numpy as np
import pyarrow as pa
import pytest
from tracklift.llm.quality import fit_network, fit_quality_model, fit_temperature
from tracklift.llm.random_indexing import fit_word_vectors
from tracklift.llm.training import sigmoid


def test_words_in_similar_contexts_have_similar_vectors(documents_of):
    rng = random.Random(0)
    texts = [f"the {rng.choice(['cat', 'dog'])} eats" for _ in range(99)] + [
        "a red car drives",
        None,
    ] * 99

    first, second = (
        fit_word_vectors(documents_of(texts).repartition(num_partitions))
        for num_partitions in (1, 5)
    )

    cat, dog, car, unseen = first.pool(pa.array(["cat", "dog", "car", "unseen"]))[
        :, :32
    ]
    assert cat @ dog > 0.99 and cat @ car < 0.5 and not unseen.any()
    np.testing.assert_array_equal(first.vectors, second.vectors)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)

    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_network_learns_nonlinear_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = sigmoid(3 * features[:, 0] * features[:, 1])

    network = fit_network(
        features[:10_000],
        (rng.random(10_000) < true_probs[:10_000]).astype(int),
        32,
        seed=0,
    )

    assert (
        np.abs(network.probabilities(features[10_000:]) - true_probs[10_000:]).mean()
        < 0.04
    )


def test_model_fit_without_labels_predicts_neutral_scores(table, documents_of):
    docs = documents_of(["a b", None])

    model = fit_quality_model(docs, table("doc_id BIGINT, quality INT", [(0, None)]))

    assert [row.score for row in model.predict(docs).collect()] == [0.5, 0.5]
