"""Column definitions: labels, model features, and latent ground truth that must be excluded from model inputs."""

from collections.abc import Iterable
from dataclasses import dataclass

# Ground truth and logged propensity scores. Using them as features would cause target leakage.
LATENT_NAMES = ("propensity_score",)
LATENT_PREFIXES = ("true_ite", "control_", "treatment_", "observed_outcome_", "_")


def is_latent(column: str) -> bool:
    name = column.lower()
    return name in LATENT_NAMES or name.startswith(LATENT_PREFIXES)


@dataclass(frozen=True)
class LabelColumns:
    """Column names for the 0/1 treatment, the observed outcome and the true effect (which a table may lack)."""

    treatment: str
    outcome: str
    truth: str

    @property
    def names(self) -> tuple[str, str, str]:
        return self.treatment, self.outcome, self.truth


@dataclass(frozen=True)
class FeatureSet:
    """Column names for a model's categorical and numeric features."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def allowed_in(self, columns: Iterable[str]) -> "FeatureSet":
        """Return the non-latent features present in ``columns``, preserving feature order."""
        allowed = {column for column in columns if not is_latent(column)}
        return FeatureSet(
            tuple(name for name in self.categorical if name in allowed),
            tuple(name for name in self.numeric if name in allowed),
        )


CAMPAIGN_LABELS = LabelColumns(
    treatment="t", outcome="streams", truth="true_ite_streams"
)
OBSERVATION_LABELS = LabelColumns(
    treatment="promoted", outcome="engagement", truth="_tau"
)

CATALOG_FEATURES = FeatureSet(
    categorical=("genre", "artist_tier"),
    numeric=(
        "artist_popularity_score",
        "release_age_days",
        "num_followers",
        "playlist_appearances",
        "listener_demo_gen_z_share",
        "listener_demo_millennial_share",
        "listener_demo_premium_share",
    ),
)

LOOK_BACK_TOTALS = (
    "historical_streams",
    "historical_saves",
    "historical_shares",
    "historical_skips",
)

# Track features available on a campaign row before the campaign starts.
BOOKING_FEATURES = FeatureSet(
    CATALOG_FEATURES.categorical, CATALOG_FEATURES.numeric + LOOK_BACK_TOTALS
)

# History aggregates included in the training view.
VIEW_HISTORY_COLUMNS = (
    "hist_streams_sum_6m",
    "hist_streams_mean_6m",
    "hist_streams_std_6m",
    "hist_saves_sum_6m",
    "stream_velocity_6m",
)

# Maps each one-hot indicator column to its promotion type.
PROMOTION_FLAGS = {
    "promo_type_homepage": "homepage",
    "promo_type_playlist": "playlist",
    "promo_type_push": "push_notification",
    "promo_type_recommendation": "recommendation_slot",
}

# Training view columns that the treatment cannot have affected. The lift models use these by default.
PRE_TREATMENT_FEATURES = FeatureSet(
    CATALOG_FEATURES.categorical,
    (
        *CATALOG_FEATURES.numeric,
        *VIEW_HISTORY_COLUMNS,
        "historical_streams",
        "skip_rate",
    ),
)

# Adds campaign attributes and rates. These leak the treatment, so use them only in descriptive models.
ALL_VIEW_FEATURES = FeatureSet(
    (*PRE_TREATMENT_FEATURES.categorical, "promotion_type"),
    (
        *PRE_TREATMENT_FEATURES.numeric,
        "promotion_duration_days",
        "promotion_budget_usd",
        *PROMOTION_FLAGS,
        "save_rate",
        "share_rate",
        "completion_rate",
    ),
)

FEATURE_LISTS = {"pre_campaign": PRE_TREATMENT_FEATURES, "full": ALL_VIEW_FEATURES}

# Features for the model that scores candidates and requests.
SCORING_FEATURES = FeatureSet(
    categorical=(
        "genre",
        "artist_tier",
        "release_recency_bucket",
        "playlist_inclusion",
    ),
    numeric=(
        "artist_monthly_listeners",
        "track_popularity_score",
        "prior_stream_velocity",
        "social_mention_count",
        "days_since_release",
        "acousticness",
        "danceability",
        "existing_playlist_placements",
    ),
)

# Features for the second-stage rankers.
RANKING_FEATURES = FeatureSet(
    numeric=(
        "predicted_lift_score",
        "track_quality_score",
        "artist_popularity_score",
        "historical_streams",
        "hist_streams_mean_6m",
        "hist_saves_sum_6m",
        "engagement_index",
        "completion_rate",
        "save_rate",
    )
)
