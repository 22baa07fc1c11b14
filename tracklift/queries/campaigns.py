"""Campaign diagnostics to run before training: treatment arms, overlap, holdout splits and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracklift.columns import BOOKING_FEATURES, CAMPAIGN_LABELS, OBSERVATION_LABELS
from tracklift.operators import arms
from tracklift.operators.approaches import join_lift_scores
from tracklift.operators.quantiles import compute_approximate_quantiles
from tracklift.operators.relevance import with_relevance
from tracklift.operators.scaling import IMPUTED_COLUMNS
from tracklift.operators.splits import (
    LIFT_TEST_FRACTION,
    RANKING_TEST_FRACTION,
    with_test_flag,
)
from tracklift.queries.inputs import read_campaigns_with_lift
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import read_table, read_tables


def treatment_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arm sizes, promotion rate and unadjusted outcome difference for both training sources.

    Run before training: ``can_train`` is false if an arm has fewer than ten valid rows. The difference is not a causal
    estimate, since promoted tracks differ systematically from unpromoted ones.
    """
    labels_by_table = {
        "campaigns": CAMPAIGN_LABELS,
        "campaign_observations": OBSERVATION_LABELS,
    }
    campaign_summary, observation_summary = (
        arms.summarize_arms(df, labels).select(lit(name).alias("source_table"), "*")
        for (name, labels), df in zip(
            labels_by_table.items(), read_tables(spark, data_dir, *labels_by_table)
        )
    )
    return campaign_summary.unionByName(observation_summary)


def arm_feature_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-treatment covariate balance between promoted and unpromoted tracks.

    A large standardized difference indicates a feature that influenced treatment assignment and must be included in
    the lift model.
    """
    return arms.compute_feature_balance(
        read_table(spark, data_dir, "campaigns"), BOOKING_FEATURES.numeric
    )


def propensity_band_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed uplift by propensity score band.

    A band with only one treatment arm indicates a lack of overlap. Propensity scores outside [0, 1] are excluded.
    """
    return arms.compute_uplift_by_propensity_band(
        read_table(spark, data_dir, "campaigns")
    )


def segment_observed_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed, predicted and true lift by genre and artist tier.

    Helps detect segment-level model bias. Campaigns without a score are still included in the observed metrics.
    """
    campaigns, lift_scores = read_tables(
        spark, data_dir, "campaigns", "prior_lift_scores"
    )
    return arms.compute_uplift_by_segment(
        join_lift_scores(campaigns, lift_scores, "left"), ["genre", "artist_tier"]
    )


def approx_campaign_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the large-valued campaign columns in a single pass.

    Avoids the extra passes needed for exact quartiles. The rank error is at most 0.01% of the row count.
    """
    campaigns = read_table(spark, data_dir, "campaigns")
    return compute_approximate_quantiles(
        campaigns, [*IMPUTED_COLUMNS, "streams", "true_ite_streams"], [25, 50, 75]
    )


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split for the lift models, holding out 20% of each treatment arm.

    Both sets preserve the promotion rate. Sampling depends only on ``track_id``, so the split is reproducible.
    """
    assignments = (
        read_table(spark, data_dir, "campaigns")
        .filter("t IN (0, 1)")
        .select("track_id", "t")
    )
    return with_test_flag(assignments, LIFT_TEST_FRACTION, treatment="t")


def ranking_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split for the rankers, holding out 25% of the scored tracks.

    The holdout size is exact (rounded up), and sampling is independent of scores and labels.
    """
    return with_test_flag(
        materialize(read_campaigns_with_lift(spark, data_dir).select("track_id")),
        RANKING_TEST_FRACTION,
    )


def relevance_labels(
    spark: SparkSession, data_dir: str, approximate: bool = False
) -> DataFrame:
    """Label the top quartile of tracks by treatment effect as relevant.

    These are the rankers' training labels. Uses the true effect where available, falling back to predicted lift.
    """
    effects = read_campaigns_with_lift(spark, data_dir).select(
        "track_id", "true_ite_streams", "predicted_lift_score"
    )
    labelled = with_relevance(materialize(effects), approximate=approximate)
    return labelled.select("track_id", "target", "threshold", "relevance")


def approx_relevance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``relevance_labels`` using an approximate quantile as the threshold.

    Saves one pass over the data. The threshold's rank error is at most 0.01% of the track count.
    """
    return relevance_labels(spark, data_dir, approximate=True)
