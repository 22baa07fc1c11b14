"""Test that training is reproducible: the same data and settings give the same models on any machine."""

from pyspark.sql.functions import col

from tests.made_up import make_confounded_campaign
from tests.support import assert_same_rows
from tracklift.columns import FeatureSet
from tracklift.models.learners import fit_learner
from tracklift.models.rankers import fit_ranker
from tracklift.models.regressors import ModelSettings
from tracklift.operators.queues import build_promotion_queue
from tracklift.plans.ranking_training import build_ranking_examples

SETTINGS = ModelSettings(trees=2, depth=3)


def test_lifts_scores_and_queue_are_independent_of_shuffle_partition_count(
    spark, tmp_path
):
    make_confounded_campaign(size=25_000).to_parquet(tmp_path / "rows.parquet")

    def run_pipeline(num_partitions: int):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        df = session.read.parquet(str(tmp_path / "rows.parquet")).repartition(
            num_partitions
        )
        model = fit_learner(
            df,
            "x_learner",
            FeatureSet(("genre",), ("popularity", "age")),
            settings=SETTINGS,
        )
        predicted = model.transform(df).withColumnRenamed("ite", "predicted_lift_score")
        examples = build_ranking_examples(
            predicted.withColumn("artist_popularity_score", col("popularity"))
        )
        scored = fit_ranker(
            examples.filter("NOT is_test"), "pairwise", SETTINGS
        ).transform(examples)
        return (
            scored.toArrow(),
            build_promotion_queue(scored)
            .select("track_id", "promotion_rank")
            .toArrow(),
        )

    for single_partition_result, multi_partition_result in zip(
        run_pipeline(1), run_pipeline(8)
    ):
        assert_same_rows(single_partition_result, multi_partition_result)
