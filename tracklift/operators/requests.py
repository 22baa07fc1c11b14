"""Build responses to scoring and ranking requests.

All tracks of a request arrive in one row, so a per-request window partition is never larger than data that a single
task has already read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, posexplode, row_number

from tracklift.functions.engagement import meets_min_lift
from tracklift.operators.ordering import score_desc_order
from tracklift.operators.validation import has_valid_top_k, requested_top_k

_REQUEST_COLUMNS = ("request_id", "top_k", "min_uplift")


def explode_requests(requests_df: DataFrame) -> DataFrame:
    """Explode ``track_list`` into one row per entry, with a one-based ``entry_no`` and the request parameters."""
    entries = requests_df.select(
        *_REQUEST_COLUMNS, posexplode("track_list").alias("slot", "entry")
    )
    return entries.select(
        *_REQUEST_COLUMNS, (col("slot") + 1).alias("entry_no"), "entry.*"
    )


def rank_within_requests(
    entries: DataFrame, lift: str, ties: Sequence[str]
) -> DataFrame:
    request_window = Window.partitionBy("request_id").orderBy(
        *score_desc_order(lift, ties)
    )
    return entries.withColumn("rank", row_number().over(request_window).cast("long"))


def shortlist(entries: DataFrame, lift: str, ties: Sequence[str]) -> DataFrame:
    """Return the ``top_k`` entries per request with their ``rank``. ``min_uplift`` applies only if positive."""
    # The minimum lift only trims the tail of a ranked list, so it is safe to filter after ranking. Before the window,
    # Spark would push the predicate down past the lift model and re-evaluate the model for each use of its prediction.
    is_shortlisted = (col("rank") <= requested_top_k()) & meets_min_lift(
        lift, col("min_uplift")
    )
    return rank_within_requests(entries, lift, ties).filter(is_shortlisted)


def build_shortlists_from_scores(
    requests_df: DataFrame, lift_scores_df: DataFrame
) -> DataFrame:
    """Serve ranking requests from precomputed scores, deduplicating retries and dropping unscored tracks."""
    requested_tracks_df = (
        requests_df.filter((col("endpoint") == "rank") & has_valid_top_k())
        .select(*_REQUEST_COLUMNS, explode("track_list.track_id").alias("track_id"))
        .distinct()
    )
    scores_df = lift_scores_df.select("track_id", "predicted_lift_score").dropna()
    ranked_df = shortlist(
        requested_tracks_df.join(scores_df, "track_id"),
        "predicted_lift_score",
        ["track_id"],
    )
    return ranked_df.select("request_id", "rank", "track_id", "predicted_lift_score")
