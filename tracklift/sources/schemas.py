"""Schema definitions for the input tables and the feature store."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tracklift.columns import SCORING_FEATURES, FeatureSet

TEXT = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
UTC_TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CATALOG_COLUMNS = {
    "genre": TEXT,
    "artist_tier": TEXT,
    "artist_popularity_score": DOUBLE,
    "release_age_days": BIGINT,
    "num_followers": BIGINT,
    "playlist_appearances": BIGINT,
    "listener_demo_gen_z_share": DOUBLE,
    "listener_demo_millennial_share": DOUBLE,
    "listener_demo_premium_share": DOUBLE,
}
_PROMOTION_COLUMNS = {
    "promoted": BIGINT,
    "t": BIGINT,
    "promotion_type": TEXT,
    "promotion_duration_days": BIGINT,
    "promotion_budget_usd": DOUBLE,
    "propensity_score": DOUBLE,
}
_ENGAGEMENT_COLUMNS = {
    "streams": BIGINT,
    "likes": BIGINT,
    "saves": BIGINT,
    "shares": BIGINT,
    "completion_rate": DOUBLE,
    "engagement_index": DOUBLE,
    "historical_streams": BIGINT,
    "historical_saves": BIGINT,
    "historical_shares": BIGINT,
    "historical_skips": BIGINT,
}
_SCORING_COLUMNS = {
    "track_id": TEXT,
    "genre": TEXT,
    "artist_tier": TEXT,
    "release_recency_bucket": TEXT,
    "playlist_inclusion": TEXT,
    "artist_monthly_listeners": DOUBLE,
    "track_popularity_score": DOUBLE,
    "prior_stream_velocity": DOUBLE,
    "social_mention_count": DOUBLE,
    "days_since_release": BIGINT,
    "acousticness": DOUBLE,
    "danceability": DOUBLE,
    "existing_playlist_placements": BIGINT,
}

SCORING_INPUT_SCHEMA = build_schema(**_SCORING_COLUMNS)

INPUT_TABLES = {
    "tracks": build_schema(
        track_id=TEXT, **_CATALOG_COLUMNS, listener_demo_primary=TEXT
    ),
    "engagement_history": build_schema(
        track_id=TEXT,
        month=TEXT,
        month_index=BIGINT,
        streams=BIGINT,
        likes=BIGINT,
        saves=BIGINT,
        shares=BIGINT,
        skips=BIGINT,
        completion_rate=DOUBLE,
    ),
    "campaigns": build_schema(
        track_id=TEXT,
        **_PROMOTION_COLUMNS,
        **_ENGAGEMENT_COLUMNS,
        **_CATALOG_COLUMNS,
        true_ite_streams=DOUBLE,
    ),
    "prior_lift_scores": build_schema(
        track_id=TEXT, predicted_lift_score=DOUBLE, control_outcome_pred=DOUBLE
    ),
    "prior_ranking_scores": build_schema(track_id=TEXT, ranking_score=DOUBLE),
    "listening_events": build_schema(
        event_id=BIGINT,
        track_id=TEXT,
        listener_id=BIGINT,
        event_type=TEXT,
        event_ts=UTC_TIME,
        received_ts=UTC_TIME,
        completion=DOUBLE,
        surface=TEXT,
        player_info=TEXT,
    ),
    "campaign_observations": build_schema(
        **_SCORING_COLUMNS, promoted=BIGINT, engagement=DOUBLE, _tau=DOUBLE
    ),
    "candidate_tracks": build_schema(candidate_id=BIGINT, **_SCORING_COLUMNS),
    "candidate_files": build_schema(file_id=BIGINT, file_name=TEXT, content=TEXT),
    "score_requests": build_schema(
        request_id=BIGINT,
        received_ts=UTC_TIME,
        endpoint=TEXT,
        top_k=BIGINT,
        min_uplift=DOUBLE,
        track_list=ArrayType(SCORING_INPUT_SCHEMA),
    ),
}

# Source tables used to build the feature tables.
RAW_TABLES = ("tracks", "engagement_history", "campaigns")

# Columns that an input may omit. In particular, the true treatment effect is known only in controlled studies.
OPTIONAL_COLUMNS = frozenset(
    {
        "true_ite_streams",
        "_tau",
        "candidate_id",
        "listener_demo_primary",
        "surface",
        "player_info",
    }
)

FEATURE_TABLES = {
    "track_features": build_schema(
        track_id=TEXT,
        **_CATALOG_COLUMNS,
        hist_streams_sum_6m=DOUBLE,
        hist_streams_mean_6m=DOUBLE,
        hist_streams_std_6m=DOUBLE,
        hist_saves_sum_6m=DOUBLE,
        hist_shares_sum_6m=DOUBLE,
        hist_skips_sum_6m=DOUBLE,
        hist_completion_mean_6m=DOUBLE,
        stream_velocity_6m=DOUBLE,
    ),
    "promotion_features": build_schema(
        track_id=TEXT,
        **_PROMOTION_COLUMNS,
        promo_type_homepage=BIGINT,
        promo_type_playlist=BIGINT,
        promo_type_push=BIGINT,
        promo_type_recommendation=BIGINT,
    ),
    "engagement_features": build_schema(
        track_id=TEXT,
        **_ENGAGEMENT_COLUMNS,
        save_rate=DOUBLE,
        share_rate=DOUBLE,
        skip_rate=DOUBLE,
    ),
}


def build_model_input_schema(table_name: str, features: FeatureSet) -> StructType:
    """Build the observations or candidates schema with ``features`` in place of the default scoring features."""
    declared_types = {field.name: field.dataType for field in INPUT_TABLES[table_name]}
    column_types = (
        dict.fromkeys(features.categorical, TEXT)
        | dict.fromkeys(features.numeric, DOUBLE)
        | declared_types
    )
    non_feature_columns = [
        name for name in declared_types if name not in SCORING_FEATURES.names
    ]
    return build_schema(
        **{name: column_types[name] for name in (*non_feature_columns, *features.names)}
    )
