import itertools

import numpy as np
import pytest

from tests.made_up import make_confounded_campaign
from tracklift.columns import FeatureSet
from tracklift.models import explain
from tracklift.models.outcome import OutcomeModel
from tracklift.models.regressors import ModelSettings
from tracklift.models.shapley import AdditiveModel, Leaf, Turn

FEATURES = FeatureSet(("genre",), ("popularity", "age"))


def coalition_value(
    model: AdditiveModel, vector: np.ndarray, coalition: set[int]
) -> float:
    """Return the expected prediction given only the features (Shapley players) in ``coalition``."""
    total = model.intercept + model.coefficients @ np.where(
        np.isin(model.players, list(coalition)), vector, model.means
    )
    for leaf in model.leaves:
        branch_probabilities = [
            (
                (vector[split.slot] <= split.threshold) == split.goes_left
                if model.players[split.slot] in coalition
                else split.share
            )
            for split in leaf.path
        ]
        total += leaf.value * np.prod(branch_probabilities)
    return total


def test_contributions_match_brute_force_shapley_values():
    rng = np.random.default_rng(2)

    def make_split() -> Turn:
        return Turn(
            rng.integers(6), rng.random(), rng.random() < 0.5, rng.uniform(0.01, 0.99)
        )

    leaves = tuple(
        Leaf(rng.normal(), tuple(make_split() for _ in range(depth)))
        for depth in [0, 1, 2, 3, 5, 8, 8, 12]
    )
    model = AdditiveModel(
        5, np.array([0, 1, 2, 3, 3, 3]), rng.random(6), 1.5, rng.normal(size=6), leaves
    )
    vectors = rng.random((6, 6))

    expected = np.zeros((len(vectors), 5))
    orders = list(itertools.permutations(range(5)))
    for (row, vector), order in itertools.product(enumerate(vectors), orders):
        expected[row, list(order)] += np.diff(
            [coalition_value(model, vector, set(order[:k])) for k in range(6)]
        ) / len(orders)

    np.testing.assert_allclose(model.contributions(vectors), expected, atol=1e-12)
    assert model.base_value() == pytest.approx(
        coalition_value(model, vectors[0], set())
    )


@pytest.mark.parametrize("estimator", ["linear_boosted_trees", "random_forest"])
def test_attributions_sum_to_spark_prediction(spark, estimator):
    df = spark.createDataFrame(make_confounded_campaign())
    model = OutcomeModel.fit(
        df.where("t = 1"),
        FEATURES,
        "streams",
        ModelSettings(estimator, trees=3, depth=3),
    )

    attributions_df = explain.compute_attributions(model, df)
    by_track = attributions_df.toPandas().groupby("track_id")

    assert by_track.size().tolist() == [3] * 600
    np.testing.assert_allclose(
        by_track.contribution.sum() + by_track.base_value.max(),
        by_track.prediction.max(),
        rtol=1e-9,
    )

    summary = (
        explain.summarize_attributions(attributions_df)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    mean_abs_contributions = (
        by_track.obj.contribution.abs().groupby(by_track.obj.feature).mean()
    )
    np.testing.assert_allclose(
        summary.mean_contribution,
        by_track.obj.groupby("feature").contribution.mean(),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        summary.mean_absolute_contribution, mean_abs_contributions
    )
    np.testing.assert_allclose(
        summary.importance, mean_abs_contributions / mean_abs_contributions.sum()
    )
    assert summary.importance.idxmax() == "popularity"


@pytest.mark.parametrize(
    ("estimator", "outcome", "removed"),
    [
        # The first stump explains all of Var(4a) = 4. At learning rate 0.5, the second explains 75% of Var(2b) = 1.
        ("boosted_trees", "4 * a + 2 * b", {"a": 4, "b": 0.75, "c": 0}),
        ("linear", "2 * a - 4 * b", {"a": 1, "b": 4, "c": 0}),
        # The linear stage cannot fit the quadratic term (variance 2). The first stump explains 0.5
        # and the second, at learning rate 0.5, explains 0.84375.
        ("linear_boosted_trees", "4 * a + 3 * c * c", {"a": 4, "b": 0, "c": 1.34375}),
    ],
)
def test_importance_is_share_of_squared_error_reduction(
    spark, table, estimator, outcome, removed
):
    rows = [
        (str(point), *point[1:])
        for point in itertools.product(range(5), (0, 1), (0, 1), (-1, 0, 1))
    ]
    df = table("track_id STRING, a INT, b INT, c INT", rows).selectExpr(
        "*", f"{outcome} AS y"
    )
    settings = ModelSettings(
        estimator, trees=2, depth=1, learning_rate=0.5, min_leaf_rows=1
    )
    model = OutcomeModel.fit(df, FeatureSet(numeric=("a", "b", "c")), "y", settings)

    importances = explain.compute_feature_importances(
        spark, model.encoder, {"treated": model.regressor}
    ).collect()

    expected = {
        name: reduction / sum(removed.values()) for name, reduction in removed.items()
    }
    assert {row.feature: row.importance for row in importances} == pytest.approx(
        expected, abs=2e-4
    )
    assert {row.feature: row.importance_rank for row in importances}[
        max(removed, key=removed.get)
    ] == 1
