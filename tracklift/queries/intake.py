"""Ingestion and validation of scoring inputs."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.plans import intake
from tracklift.sources.scratch import new_run_folder
from tracklift.sources.tables import read_table


def csv_candidate_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded CSV files and return every record with typed columns and its status.

    Uploads are created manually, so nothing is dropped silently: parsed records are written for scoring, malformed
    records are retained with their raw text, and files with missing columns are reported.
    """
    return intake.ingest_uploads(
        read_table(spark, data_dir, "candidate_files"), new_run_folder(spark, "uploads")
    )


def candidate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each candidate and return its status and failed fields.

    Valid rows are written for scoring. Invalid rows are quarantined so that the errors can be reported back to the
    submitter.
    """
    candidates = read_table(spark, data_dir, "candidate_tracks")
    validated_df = intake.run_candidate_validation(
        candidates, new_run_folder(spark, "candidates")
    )
    return validated_df.select("candidate_id", "track_id", "is_valid", "failed_fields")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its status and any rejection reason.

    One invalid entry rejects the whole request, since a partial ranking would be misleading. Rejected requests are
    quarantined, and retries are deduplicated.
    """
    return intake.run_request_validation(
        read_table(spark, data_dir, "score_requests"), new_run_folder(spark, "requests")
    )
