"""Streaming inference for candidate tracks and scoring requests using a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tracklift.execution import run_concurrently
from tracklift.models.learners import LiftModel
from tracklift.models.scoring import score_candidates, score_records
from tracklift.operators.requests import (
    rank_within_requests,
    explode_requests,
    shortlist,
)
from tracklift.operators.validation import validate_candidates, validate_requests
from tracklift.sources.incremental import AppendOnlyTable, DeduplicationLog
from tracklift.sources.schemas import INPUT_TABLES
from tracklift.sources.tables import read_stream
from tracklift.streaming.runner import TriggerConfig, start_stream

# Maps each endpoint to the function that ranks and filters a request's scored entries.
_ENDPOINTS = {"score": rank_within_requests, "rank": shortlist}


class CandidateScoringStream:
    """Appends valid candidates' scores to ``scores`` and invalid candidates with their failed fields to ``rejected``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.scores = AppendOnlyTable(
            spark,
            f"{output_dir}/scores",
            """candidate_id BIGINT, track_id STRING, engagement_if_promoted DOUBLE, engagement_if_not_promoted DOUBLE,
               incremental_lift DOUBLE, promotion_propensity DOUBLE""",
        )
        rejected_schema = (
            f"{INPUT_TABLES['candidate_tracks'].toDDL()}, failed_fields STRING"
        )
        self.rejected = AppendOnlyTable(
            spark, f"{output_dir}/rejected_candidates", rejected_schema
        )

    def start(
        self,
        candidates_path: str,
        model_path: str,
        trigger_config: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        model = LiftModel.load(self.spark, model_path)

        def process_batch(validated: DataFrame, batch_id: int) -> None:
            run_concurrently(
                self.spark,
                lambda: self.scores.append(
                    score_candidates(model, validated.filter("is_valid")), batch_id
                ),
                lambda: self.rejected.append(
                    validated.filter("NOT is_valid"), batch_id
                ),
            )

        candidates = read_stream(
            self.spark,
            candidates_path,
            "candidate_tracks",
            trigger_config.files_per_batch,
        )
        return start_stream(
            validate_candidates(candidates),
            process_batch,
            self.output_dir,
            trigger_config,
        )

    def read(self) -> DataFrame:
        return self.scores.read()


class RequestStream:
    """Processes requests for one ``endpoint``, deduplicating retries by request ID.

    ``score`` returns every entry of a request, ranked by lift; ``rank`` returns only the ``top_k`` entries with lift
    of at least ``min_uplift``. Requests for the other endpoint are skipped. Invalid requests, including those for an
    unknown endpoint, are written to ``rejected`` with their status.
    """

    def __init__(self, spark: SparkSession, output_dir: str, endpoint: str):
        if endpoint not in _ENDPOINTS:
            raise ValueError(
                f"Unknown endpoint {endpoint!r}; choose from {', '.join(_ENDPOINTS)}"
            )
        self.spark = spark
        self.output_dir = output_dir
        self.endpoint = endpoint
        self.seen = DeduplicationLog(spark, f"{output_dir}/request_ids", "request_id")
        rejected_schema = f"{INPUT_TABLES['score_requests'].toDDL()}, status STRING"
        self.rejected = AppendOnlyTable(
            spark, f"{output_dir}/rejected_requests", rejected_schema
        )
        self.responses = AppendOnlyTable(
            spark,
            f"{output_dir}/responses",
            """request_id BIGINT, entry_no INT, track_id STRING,
               mu_1 DOUBLE, mu_0 DOUBLE, tau DOUBLE, promotion_propensity DOUBLE, rank BIGINT""",
        )

    def start(
        self,
        requests_path: str,
        model_path: str,
        trigger_config: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        model = LiftModel.load(self.spark, model_path)

        def build_responses(valid_requests: DataFrame) -> DataFrame:
            # Scoring is the expensive step, so repartition the entries first to avoid skew from large requests.
            scored = score_records(
                model,
                explode_requests(valid_requests).repartition("request_id", "entry_no"),
            )
            return _ENDPOINTS[self.endpoint](scored, "tau", ["track_id", "entry_no"])

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.seen.unseen(batch_df, batch_id) as new_requests:
                validated = validate_requests(new_requests)
                run_concurrently(
                    self.spark,
                    lambda: self.responses.append(
                        build_responses(validated.filter("status = 'ok'")), batch_id
                    ),
                    lambda: self.rejected.append(
                        validated.filter("status != 'ok'"), batch_id
                    ),
                )

        requests = read_stream(
            self.spark, requests_path, "score_requests", trigger_config.files_per_batch
        )
        is_other_endpoint = (
            col("endpoint")
            .isin(*(_ENDPOINTS.keys() - {self.endpoint}))
            .eqNullSafe(True)
        )
        return start_stream(
            requests.filter(~is_other_endpoint),
            process_batch,
            self.output_dir,
            trigger_config,
        )

    def read(self) -> DataFrame:
        return self.responses.read()
