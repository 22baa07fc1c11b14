"""Check that more training rows increase partition size rather than task count, since every task returns a result."""

from functools import partial

import pytest
from pyspark.ml import Estimator

from tests import made_up
from tracklift.models import training_data
from tracklift.models.regressors import ModelSettings
from tracklift.plans import lift_training
from tracklift.plans.end_to_end import run_promotion
from tracklift.queries import lift, scoring
from tracklift.sources.tables import read_table

TINY_SETTINGS = ModelSettings(trees=1, depth=1, min_leaf_rows=2)
NUM_TASKS = 32


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write synthetic tables with 55 usable campaigns and observations, and 90 candidates."""
    tables = made_up.make_edge_case_tables()
    for index, (campaign, observation) in enumerate(
        zip(tables["campaigns"], tables["campaign_observations"])
    ):
        campaign.update(
            t=index % 2, streams=10 * index, likes=index, true_ite_streams=float(index)
        )
        observation.update(promoted=index % 2, engagement=10.0 * index)
    return made_up.write_tables(tmp_path_factory.mktemp("layout"), tables)


@pytest.fixture
def tasks_per_fit(monkeypatch) -> list[int]:
    """Record the partition count of each Spark ML fit, with a few dozen rows partitioned like hundreds of thousands."""
    original_fit, partition_counts = Estimator.fit, []

    def fit_spy(self, dataset):
        partition_counts.append(dataset.rdd.getNumPartitions())
        assert max(partition_counts) <= NUM_TASKS
        return original_fit(self, dataset)

    monkeypatch.setattr(training_data, "MIN_PARTITION_ROWS", 1)
    monkeypatch.setattr(Estimator, "fit", fit_spy)
    return partition_counts


@pytest.mark.parametrize(
    ("row_count", "partitions"),
    [(0, 1), (250_000, 31), (2_500_000, 32), (15_000_000, 32), (99_500_000, 100)],
)
def test_repartition_fills_partitions_before_adding_more_and_preserves_rows(
    spark, row_count, partitions
):
    repartitioned_df = training_data.repartition_and_sort(
        spark.range(50).selectExpr("string(id) AS track_id"), row_count
    )

    assert repartitioned_df.rdd.getNumPartitions() == partitions
    assert sorted(int(row.track_id) for row in repartitioned_df.collect()) == list(
        range(50)
    )


def test_per_outcome_training_limits_task_count(spark, data_dir, tasks_per_fit):
    campaigns = read_table(spark, data_dir, "campaigns")

    lifts = lift_training.estimate_lift_per_outcome(
        campaigns, ["streams", "likes"], settings=TINY_SETTINGS
    )

    assert tasks_per_fit == [NUM_TASKS] * 18
    assert lifts.count() == 2 * 55


def test_learner_comparison_limits_task_count(spark, data_dir, tasks_per_fit, tmp_path):
    comparison_df = lift_training.compare_learners(
        read_table(spark, data_dir, "campaigns"), str(tmp_path), TINY_SETTINGS
    )

    assert tasks_per_fit == [NUM_TASKS] * 15
    assert comparison_df.count() == 4 * 12


def test_feature_list_comparison_limits_task_count(
    spark, data_dir, tasks_per_fit, tmp_path
):
    campaigns = read_table(spark, data_dir, "campaigns")

    comparison_df = lift_training.compare_feature_lists(
        campaigns, str(tmp_path), settings=TINY_SETTINGS
    )

    assert tasks_per_fit == [NUM_TASKS] * 18
    assert comparison_df.count() == 2 * 12


def test_promotion_run_limits_task_count_for_learners_and_rankers(
    spark, data_dir, tasks_per_fit, tmp_path
):
    run = run_promotion(
        spark,
        data_dir,
        str(tmp_path),
        lift_settings=TINY_SETTINGS,
        ranker_settings=TINY_SETTINGS,
    )

    assert tasks_per_fit == [NUM_TASKS] * 15
    assert run.row_counts["top_promotion_candidates"] == run.row_counts["training_view"]


def test_x_learner_training_limits_task_count(
    spark, data_dir, tasks_per_fit, monkeypatch
):
    monkeypatch.setattr(
        lift, "fit_learner", partial(lift.fit_learner, settings=TINY_SETTINGS)
    )

    lifts = lift.x_learner_lift(spark, data_dir)

    assert tasks_per_fit == [NUM_TASKS] * 9
    assert lifts.count() == 55


def test_candidate_stream_model_training_limits_task_count(
    spark, data_dir, tasks_per_fit, monkeypatch
):
    monkeypatch.setattr(
        scoring, "fit_learner", partial(scoring.fit_learner, settings=TINY_SETTINGS)
    )

    scores = scoring.stream_candidate_scoring(spark, data_dir)

    assert tasks_per_fit == [NUM_TASKS] * 9
    assert scores.dropna().count() == scores.count() > 0


def test_candidate_ranking_model_training_limits_task_count(
    spark, data_dir, tasks_per_fit, monkeypatch
):
    monkeypatch.setattr(
        scoring, "fit_learner", partial(scoring.fit_learner, settings=TINY_SETTINGS)
    )

    ranked_df = scoring.batch_rank_job(spark, data_dir)

    assert tasks_per_fit == [NUM_TASKS] * 9
    assert sorted(row.rank for row in ranked_df.collect()) == list(range(1, 91))


def test_scoring_model_training_limits_task_count(
    spark, data_dir, tasks_per_fit, tmp_path
):
    observations = read_table(spark, data_dir, "campaign_observations")

    predictions = lift_training.train_scoring_model(
        observations, str(tmp_path), settings=TINY_SETTINGS
    )

    assert tasks_per_fit == [NUM_TASKS] * 9
    assert predictions.count() == 55
