"""Builders for the three feature tables, the training view that joins them, and the model training sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tracklift.columns import (
    CAMPAIGN_LABELS,
    CATALOG_FEATURES,
    PROMOTION_FLAGS,
    RANKING_FEATURES,
    VIEW_HISTORY_COLUMNS,
    FeatureSet,
    LabelColumns,
    is_latent,
)
from tracklift.functions.arms import has_treatment_and_outcome
from tracklift.functions.basics import alias_columns
from tracklift.functions.engagement import track_quality
from tracklift.functions.numeric import nan_to_null, coalesce_zero, safe_divide
from tracklift.operators.history import summarize_history, with_history_features
from tracklift.sources.schemas import FEATURE_TABLES
from tracklift.sources.tables import require_columns

# Maps each rate to its numerator and denominator columns.
RATES = {
    "save_rate": ("saves", "streams"),
    "share_rate": ("shares", "streams"),
    "skip_rate": ("historical_skips", "historical_streams"),
}

# Columns the training view selects from each feature table, besides the join key.
_VIEW_COLUMNS = {
    "track_features": (*CATALOG_FEATURES.names, *VIEW_HISTORY_COLUMNS),
    "promotion_features": tuple(FEATURE_TABLES["promotion_features"].names[1:]),
    "engagement_features": (
        "streams",
        "likes",
        "saves",
        "shares",
        "completion_rate",
        "engagement_index",
        "historical_streams",
        *RATES,
    ),
}


def track_features(tracks: DataFrame, history: DataFrame) -> DataFrame:
    """Return every catalog track with its history aggregates, which are 0 for tracks without history."""
    joined_df = with_history_features(
        tracks.join(summarize_history(history, flat=True), "track_id", "left"),
        flat=True,
    )
    return joined_df.select(FEATURE_TABLES["track_features"].names)


def with_promotion_flags(campaigns: DataFrame) -> DataFrame:
    promotion_type = col("promotion_type")
    return campaigns.withColumns(
        {
            flag: promotion_type.eqNullSafe(value).cast("long")
            for flag, value in PROMOTION_FLAGS.items()
        }
    )


def promotion_features(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's treatment and attributes, with the promotion type one-hot encoded by exact match."""
    return with_promotion_flags(campaigns).select(
        FEATURE_TABLES["promotion_features"].names
    )


def with_rates(campaigns: DataFrame, rates: Sequence[str] = tuple(RATES)) -> DataFrame:
    return campaigns.withColumns({rate: safe_divide(*RATES[rate]) for rate in rates})


def engagement_features(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's outcomes and lookback totals, with its save, share and skip rates."""
    return with_rates(campaigns).select(FEATURE_TABLES["engagement_features"].names)


def build_feature_tables(
    tracks: DataFrame, history: DataFrame, campaigns: DataFrame
) -> dict[str, DataFrame]:
    return {
        "track_features": track_features(tracks, history),
        "promotion_features": promotion_features(campaigns),
        "engagement_features": engagement_features(campaigns),
    }


def training_view(
    tables: Mapping[str, DataFrame], truth: DataFrame | None = None
) -> DataFrame:
    """Inner join the three feature tables on ``track_id``, giving one row per track.

    The latent columns of ``truth`` (such as the true effect) are left joined as labels for ranking and evaluation.
    """
    track_df, promotion_df, engagement_df = (
        tables[name].select("track_id", *columns)
        for name, columns in _VIEW_COLUMNS.items()
    )
    view_df = track_df.join(promotion_df, "track_id").join(engagement_df, "track_id")
    labels = [] if truth is None else _get_ground_truth_columns(truth)
    return (
        view_df.join(truth.select("track_id", *labels), "track_id", "left")
        if labels
        else view_df
    )


def build_training_view_from_raw(
    tracks: DataFrame, history: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Build ``training_view`` without stored feature tables, using one scan and join of campaigns instead of three."""
    campaign_features_df = with_rates(with_promotion_flags(campaigns)).select(
        "track_id",
        *_VIEW_COLUMNS["promotion_features"],
        *_VIEW_COLUMNS["engagement_features"],
        *_get_ground_truth_columns(campaigns),
    )
    track_features_df = track_features(tracks, history).select(
        "track_id", *_VIEW_COLUMNS["track_features"]
    )
    return track_features_df.join(campaign_features_df, "track_id")


def drop_latent_columns(df: DataFrame) -> DataFrame:
    return df.drop(*filter(is_latent, df.columns))


def build_training_set(
    df: DataFrame, features: FeatureSet, labels: LabelColumns = CAMPAIGN_LABELS
) -> DataFrame:
    """Select ``track_id``, ``treatment``, ``outcome`` and the allowed ``features`` from rows with valid labels."""
    require_columns(
        df, ["track_id", labels.treatment, labels.outcome], "the training data"
    )
    return df.filter(has_treatment_and_outcome(labels)).select(
        "track_id",
        col(labels.treatment).cast("int").alias("treatment"),
        col(labels.outcome).cast("double").alias("outcome"),
        *features.allowed_in(df.columns).names,
    )


def with_track_quality(df: DataFrame) -> DataFrame:
    """Add ``track_quality_score`` unless the column already exists."""
    if "track_quality_score" in df.columns:
        return df
    return df.withColumn("track_quality_score", track_quality(df.columns))


def ranking_feature_exprs(columns: Sequence[str]) -> dict[str, Column]:
    """Return the ranking features available from ``columns``, as doubles with missing values filled with 0."""
    exprs = {name: col(name) for name in RANKING_FEATURES.allowed_in(columns).names}
    exprs.setdefault("track_quality_score", track_quality(columns))
    return {
        name: coalesce_zero(nan_to_null(exprs[name]))
        for name in RANKING_FEATURES.names
        if name in exprs
    }


def build_ranking_matrix(
    df: DataFrame, keep: Sequence[str] = ("track_id",)
) -> DataFrame:
    """Select the ``keep`` columns and the features from ``ranking_feature_exprs``."""
    return df.select(*keep, *alias_columns(ranking_feature_exprs(df.columns)))


def _get_ground_truth_columns(campaigns: DataFrame) -> list[str]:
    return [
        name
        for name in campaigns.columns
        if is_latent(name) and name not in _VIEW_COLUMNS["promotion_features"]
    ]
