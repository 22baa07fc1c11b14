"""Batch and streaming jobs that score candidates and requests with a saved model trained on the observations."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.columns import OBSERVATION_LABELS, SCORING_FEATURES
from tracklift.models.learners import fit_learner
from tracklift.plans.lift_training import train_scoring_model
from tracklift.plans.scoring import rank_file, score_file
from tracklift.sources.scratch import new_run_folder
from tracklift.sources.tables import read_table, get_table_path
from tracklift.streaming.scoring import CandidateScoringStream, RequestStream


def observation_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the scoring model, and return its predictions for the valid observations.

    Holds out 20% of each arm, so the saved metrics estimate performance on new candidates.
    """
    return train_scoring_model(
        read_table(spark, data_dir, "campaign_observations"),
        new_run_folder(spark, "training"),
    )


def batch_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each candidate's engagement with and without promotion.

    No rows are rejected: missing, unseen and out-of-range values are treated as unknown. Scores are written in
    descending order of lift.
    """
    output_path = get_table_path(new_run_folder(spark, "scoring"), "scores")
    return score_file(
        spark,
        get_table_path(data_dir, "candidate_tracks"),
        output_path,
        _train_and_save_model(spark, data_dir),
    )


def batch_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 candidates by predicted lift.

    Duplicate submissions of a track are ranked separately and distinguished by ``candidate_id``.
    """
    output_path = get_table_path(new_run_folder(spark, "scoring"), "ranked")
    return rank_file(
        spark,
        get_table_path(data_dir, "candidate_tracks"),
        output_path,
        _train_and_save_model(spark, data_dir),
    )


def stream_candidate_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read candidates as a stream and score the valid ones.

    Scores match the batch job's. Invalid candidates are quarantined with their failed fields.
    """
    job = CandidateScoringStream(spark, new_run_folder(spark, "candidate-stream"))
    job.start(
        get_table_path(data_dir, "candidate_tracks"),
        _train_and_save_model(spark, data_dir),
    ).awaitTermination()
    return job.read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream of scoring requests and return every entry, ranked within its request.

    Retries are deduplicated to one response per request. A request with any invalid entry gets no response.
    """
    return _get_endpoint_responses(spark, data_dir, "score")


def stream_rank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream of ranking requests and return the top entries for each request.

    Each request sets its own ``top_k`` and ``min_uplift`` (applied only if positive). Invalid requests are quarantined.
    """
    return _get_endpoint_responses(spark, data_dir, "rank").select(
        "request_id",
        "rank",
        "entry_no",
        "track_id",
        "mu_1",
        "mu_0",
        "tau",
        "promotion_propensity",
    )


def _get_endpoint_responses(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    job = RequestStream(spark, new_run_folder(spark, "request-stream"), endpoint)
    job.start(
        get_table_path(data_dir, "score_requests"),
        _train_and_save_model(spark, data_dir),
    ).awaitTermination()
    return job.read()


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    observations = read_table(spark, data_dir, "campaign_observations")
    model_path = new_run_folder(spark, "model")
    fit_learner(observations, "x_learner", SCORING_FEATURES, OBSERVATION_LABELS).save(
        spark, model_path
    )
    return model_path
