"""The rules that candidates and scoring requests must meet. All of it works on streams too."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    when,
)

from tracklift.functions.numeric import coalesce_zero
from tracklift.sources.schemas import SCORING_INPUT_SCHEMA
from tracklift.sources.tables import get_available_columns, require_columns

# Lowest and highest valid value of each numeric scoring feature.
VALID_RANGES = {
    "artist_monthly_listeners": (0, math.inf),
    "track_popularity_score": (0, 1),
    "prior_stream_velocity": (0, math.inf),
    "social_mention_count": (0, math.inf),
    "days_since_release": (0, math.inf),
    "acousticness": (0, 1),
    "danceability": (0, 1),
    "existing_playlist_placements": (0, math.inf),
}

ENDPOINTS = ("score", "rank")

# Length of a ranked list when the caller names none, and the longest that a request may ask for.
DEFAULT_TOP_K = 100
MAX_TOP_K = 10_000


def requested_top_k() -> Column:
    return coalesce("top_k", lit(DEFAULT_TOP_K))


def has_valid_top_k() -> Column:
    return requested_top_k().between(1, MAX_TOP_K)


def validate_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``failed_fields`` (sorted names, joined by commas) and ``is_valid``."""
    require_columns(candidates, SCORING_INPUT_SCHEMA.names, "the candidates")
    failures = [
        when(~_is_valid_value(name, col(name)), name)
        for name in sorted(SCORING_INPUT_SCHEMA.names)
    ]
    checked = candidates.withColumn("failed_fields", concat_ws(",", *failures))
    return checked.withColumn("is_valid", col("failed_fields") == "")


def mask_invalid_values(candidates: DataFrame) -> DataFrame:
    """Turn numbers outside their valid range into nulls, so that a typing error cannot pass for a strong signal."""

    def masked(name: str) -> Column:
        value, (low, high) = col(name), VALID_RANGES[name]
        return when(
            value >= low if high == math.inf else value.between(low, high), value
        )

    return candidates.withColumns(
        {
            name: masked(name)
            for name in get_available_columns(candidates, list(VALID_RANGES))
        }
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``entry_count``, ``bad_entries`` and ``status``. One bad entry rejects the whole request."""

    def is_bad(entry: Column) -> Column:
        return ~reduce(
            operator.and_,
            (_is_valid_value(name, entry[name]) for name in SCORING_INPUT_SCHEMA.names),
        )

    endpoint = col("endpoint")
    status = (
        when(endpoint.isNull() | ~endpoint.isin(*ENDPOINTS), "bad_endpoint")
        .when(isnull("track_list"), "missing_tracks")
        .when((endpoint == "rank") & ~has_valid_top_k(), "bad_top_k")
        .when(col("bad_entries") > 0, "bad_track")
        .otherwise("ok")
    )
    counts = {
        "entry_count": coalesce_zero(array_size("track_list")),
        "bad_entries": coalesce_zero(array_size(F.filter("track_list", is_bad))),
    }
    return requests.withColumns(counts).withColumn("status", status)


def _is_valid_value(field: str, value: Column) -> Column:
    """Whether ``value`` is present and in range; never null. Any text passes. NaN lies above infinity, and fails."""
    return (
        value.between(*VALID_RANGES[field]).eqNullSafe(True)
        if field in VALID_RANGES
        else value.isNotNull()
    )
