"""Queries for feature tables, feature statistics, the feature store and feature encoding."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.columns import CATALOG_FEATURES, SCORING_FEATURES, FeatureSet
from tracklift.execution import get_shuffle_partitions
from tracklift.models.encoding import TableEncoding
from tracklift.operators import cleaning, features, scaling
from tracklift.operators.approaches import join_lift_scores
from tracklift.operators.audit import audit_raw_tables
from tracklift.plans.feature_etl import (
    STATISTICS_FILE,
    publish_features,
    run_feature_etl,
)
from tracklift.sources.feature_store import FeatureStore
from tracklift.sources.schemas import RAW_TABLES
from tracklift.sources.scratch import new_run_folder
from tracklift.sources.tables import read_table, read_tables

SPEND_BY_GENRE_AND_TYPE_SQL = """
    SELECT genre,
           promotion_type,
           count(*) AS track_count,
           count_if(t = 1) AS promoted_count,
           coalesce(sum(promotion_budget_usd), 0) AS total_budget_usd,
           coalesce(sum(streams), 0) AS total_streams,
           sum(CAST(hist_streams_sum_6m AS BIGINT)) AS total_history_streams,
           avg(save_rate) AS mean_save_rate
    FROM track_features
    JOIN promotion_features USING (track_id)
    JOIN engagement_features USING (track_id)
    GROUP BY genre, promotion_type
"""

CAMPAIGN_MODEL_COLUMNS = FeatureSet(
    (*CATALOG_FEATURES.categorical, "promotion_type"),
    (
        *CATALOG_FEATURES.numeric,
        "promotion_duration_days",
        "promotion_budget_usd",
        "historical_streams",
        "completion_rate",
    ),
)

TRAINING_SET_COLUMNS = FeatureSet(
    CATALOG_FEATURES.categorical,
    (*CATALOG_FEATURES.numeric, "hist_streams_mean_6m", "historical_streams"),
)


def raw_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and key and label quality issues in the raw tables.

    Run this before the pipeline to see how many tracks the joins will drop and how many campaigns are unusable for
    training.
    """
    return audit_raw_tables(*read_tables(spark, data_dir, *RAW_TABLES))


def feature_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature ETL and return the written track features.

    Adds history aggregates (0 if there is no history) and six normalized columns to every catalog track. Also writes
    the promotion features, engagement features and feature statistics.
    """
    return run_feature_etl(spark, data_dir, new_run_folder(spark, "features"))[
        "track_features"
    ]


def promotion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treatment, promotion attributes and promotion type flags for each campaign.

    Flags require an exact match on the type, so an unknown type leaves all four at 0.
    """
    return features.promotion_features(read_table(spark, data_dir, "campaigns"))


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes, lookback totals and engagement rates for each campaign.

    Rates make high- and low-volume tracks comparable. A rate is 0 when there is no valid denominator.
    """
    return features.engagement_features(read_table(spark, data_dir, "campaigns"))


def normalization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the means, standard deviations and medians used for normalization and imputation.

    They are persisted because new data must be scaled with the training statistics rather than its own.
    """
    tracks, history, campaigns = read_tables(spark, data_dir, *RAW_TABLES)
    path = f"{new_run_folder(spark, 'statistics')}/{STATISTICS_FILE}"
    scaling.FeatureStatistics.fit(
        features.track_features(tracks, history), campaigns
    ).save(spark, path)
    return scaling.FeatureStatistics.load(spark, path).to_table(spark)


def campaign_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing campaign budgets, durations and lookback streams with the column median.

    Unlike the mean, the median is robust to outliers. ``missing_count`` is the number of imputed values in each row.
    """
    campaigns = read_table(spark, data_dir, "campaigns").select(
        "track_id", *scaling.IMPUTED_COLUMNS
    )
    return scaling.impute(campaigns, scaling.fit_medians(campaigns))


def promotion_attribute_gating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset campaign attributes to their defaults for unpromoted tracks.

    A cancelled booking leaves a type and a budget on a control row, which would otherwise be counted as spend.
    """
    campaigns = read_table(spark, data_dir, "campaigns")
    return cleaning.reset_unpromoted_attributes(
        campaigns.select("track_id", "t", *cleaning.UNPROMOTED_DEFAULTS)
    )


def propensity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale logged propensity scores to the target promotion rate.

    Scores are then clipped to [0.02, 0.98] to keep inverse propensity weights bounded.
    """
    calibrated_df = cleaning.with_calibrated_propensity(
        read_table(spark, data_dir, "campaigns")
    )
    return calibrated_df.select("track_id", "calibrated_propensity")


def feature_store_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature tables to a feature store and return a summary of its contents.

    Row counts and control totals are read back from the store for reconciliation against the sources. Each load
    overwrites the previous one.
    """
    return publish_features(
        spark, data_dir, FeatureStore(spark, new_run_folder(spark, "store"))
    )


def master_training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three feature store tables into the training view, with the true effect as a label.

    Returns one row per track that has both a catalog entry and a campaign. The label is used for ranker training and
    evaluation, never as a feature.
    """
    store, campaigns = _populate_feature_store(spark, data_dir)
    return features.training_view(store.tables(), truth=campaigns)


def feature_store_sql_report(
    spark: SparkSession, data_dir: str, query: str = SPEND_BY_GENRE_AND_TYPE_SQL
) -> DataFrame:
    """Run an ad hoc SQL ``query`` against the feature tables.

    The query can reference ``track_features``, ``promotion_features`` and ``engagement_features``. The default
    aggregates spend and engagement by genre and promotion type.
    """
    store, _ = _populate_feature_store(spark, data_dir)
    return store.sql(query)


def latent_free_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, labels and allowed features of valid campaigns, excluding ground-truth columns.

    The result is safe to use with any model. Requested features missing from the campaigns table are skipped.
    """
    return features.build_training_set(
        read_table(spark, data_dir, "campaigns"), TRAINING_SET_COLUMNS
    )


def ranking_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine ranking features for every track with a campaign and a stored lift score.

    Features are unscaled, with missing values set to 0. Quality combines completion, save rate and artist popularity.
    """
    *raw_tables, lift_scores = read_tables(
        spark, data_dir, *RAW_TABLES, "prior_lift_scores"
    )
    # Each join task sorts four tables. An explicit partition count stops AQE from coalescing them into larger tasks.
    partitioned_scores = lift_scores.repartition(
        get_shuffle_partitions(spark), "track_id"
    )
    return features.build_ranking_matrix(
        join_lift_scores(
            features.build_training_view_from_raw(*raw_tables), partitioned_scores
        )
    )


def campaign_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode and standardize the campaign model features.

    Returns one row per track and feature, omitting zero-valued indicators. The fitted encoding is saved for reuse.
    """
    campaigns = read_table(spark, data_dir, "campaigns")
    return _fit_and_save_encoding(campaigns, CAMPAIGN_MODEL_COLUMNS).transform(
        campaigns, "track_id"
    )


def candidate_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode candidates using the categories and scaling fitted on the training observations.

    This makes each candidate's encoding independent of the rest of its batch. Categories unseen during training set no
    indicator.
    """
    observations, candidates = read_tables(
        spark, data_dir, "campaign_observations", "candidate_tracks"
    )
    return _fit_and_save_encoding(observations, SCORING_FEATURES).transform(
        candidates, "candidate_id"
    )


def _populate_feature_store(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureStore, DataFrame]:
    tracks, history, campaigns = read_tables(spark, data_dir, *RAW_TABLES)
    store = FeatureStore(spark, new_run_folder(spark, "store"))
    store.load(features.build_feature_tables(tracks, history, campaigns))
    return store, campaigns


def _fit_and_save_encoding(rows: DataFrame, columns: FeatureSet) -> TableEncoding:
    path = new_run_folder(rows.sparkSession, "encoding")
    TableEncoding.fit(rows, columns).save(path)
    return TableEncoding.load(rows.sparkSession, path)
