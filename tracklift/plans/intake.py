"""Ingestion and validation of candidates and requests. Invalid records are quarantined with a rejection reason."""

from pyspark.sql import DataFrame

from tracklift.execution import logged, run_concurrently
from tracklift.operators.validation import validate_candidates, validate_requests
from tracklift.sources.csv_uploads import parse_uploads, refused_files
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import write_tables


@logged("Upload ingest")
def ingest_uploads(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Parse uploaded CSV files and return every record with its status.

    Writes ``candidates`` (typed, ready for scoring), ``unreadable_lines`` (with their raw text) and ``refused_files``
    (with their missing columns).
    """
    records, _ = run_concurrently(
        uploads.sparkSession,
        lambda: materialize(parse_uploads(uploads)),
        lambda: write_tables(output_dir, {"refused_files": refused_files(uploads)}),
    )
    write_tables(
        output_dir,
        {
            "candidates": records.filter("status = 'ok'").drop("status", "line"),
            "unreadable_lines": records.filter("status != 'ok'").select(
                "file_id", "line_no", "status", "line"
            ),
        },
    )
    return records.drop("line")


def run_candidate_validation(candidates: DataFrame, output_dir: str) -> DataFrame:
    """Write ``valid_candidates`` and ``rejected_candidates``, and return all rows with their validation results."""
    validated = validate_candidates(candidates)
    write_tables(
        output_dir,
        {
            "valid_candidates": validated.filter("is_valid").drop(
                "is_valid", "failed_fields"
            ),
            "rejected_candidates": validated.filter("NOT is_valid").drop("is_valid"),
        },
    )
    return validated


def run_request_validation(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write ``rejected_requests`` (full rows) and ``request_verdicts``, deduplicating retries; return the latter."""
    validated = validate_requests(requests)
    # Deduplicate after validation to avoid shuffling the track lists of accepted requests.
    tables = {
        "request_verdicts": validated.select(
            "request_id", "entry_count", "bad_entries", "status"
        ).distinct(),
        "rejected_requests": validated.filter("status != 'ok'").dropDuplicates(
            ["request_id"]
        ),
    }
    return write_tables(output_dir, tables)["request_verdicts"]
