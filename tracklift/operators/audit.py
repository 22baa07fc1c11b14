"""Data quality checks for raw tables and post-load reconciliation metrics for feature tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from tracklift.functions.numeric import total

# The column of each feature table whose sum is reconciled against the source after a load.
CONTROL_TOTAL_COLUMNS = {
    "track_features": "hist_streams_sum_6m",
    "promotion_features": "promo_type_playlist",
    "engagement_features": "save_rate",
}


def audit_raw_tables(
    tracks_df: DataFrame, history_df: DataFrame, campaigns_df: DataFrame
) -> DataFrame:
    """Return counts of rows, key violations and invalid labels as ``check_name`` and ``found``.

    The tables are unioned and grouped by track, which scans each table once and avoids joins.
    """
    catalog_flags_df = tracks_df.select("track_id", lit(1).alias("in_catalog"))
    history_counts_df = (
        history_df.groupBy("track_id", "month_index")
        .agg(
            count("*").alias("in_history"),
            when(count("*") > 1, 1).alias("repeated_months"),
        )
        .drop("month_index")
    )
    campaign_flags_df = campaigns_df.select(
        "track_id",
        lit(1).alias("in_campaigns"),
        when(isnull("t") | ~col("t").isin(0, 1), 1).alias("without_arm"),
        when(isnull("streams"), 1).alias("without_outcome"),
    )
    unioned_df = catalog_flags_df.unionByName(
        history_counts_df, allowMissingColumns=True
    ).unionByName(campaign_flags_df, allowMissingColumns=True)
    track_counts_df = unioned_df.groupBy("track_id").agg(
        *(F.sum(name).alias(name) for name in unioned_df.columns[1:])
    )

    in_catalog = col("in_catalog")
    in_history = col("in_history")
    in_campaigns = col("in_campaigns")
    check_exprs = {
        "tracks_rows": in_catalog,
        "history_rows": in_history,
        "campaign_rows": in_campaigns,
        "master_rows": when(in_catalog.isNotNull() & in_campaigns.isNotNull(), 1),
        "repeated_history_keys": col("repeated_months"),
        "uncatalogued_history_rows": when(in_catalog.isNull(), in_history),
        "uncatalogued_campaigns": when(in_catalog.isNull(), in_campaigns),
        "tracks_without_history": when(in_history.isNull(), in_catalog),
        "tracks_without_campaign": when(in_campaigns.isNull(), in_catalog),
        "bad_treatment": col("without_arm"),
        "missing_outcome": col("without_outcome"),
    }
    totals_df = track_counts_df.agg(
        *(total(expr).alias(check_name) for check_name, expr in check_exprs.items())
    )
    return totals_df.unpivot([], None, "check_name", "found")


def audit_feature_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each feature table's control total and counts of columns, rows, distinct tracks and timestamped rows."""
    summary_dfs = [
        df.agg(
            lit(table_name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            count_distinct("track_id").alias("track_count"),
            count("feature_updated_at").alias("stamped_rows"),
            total(col(CONTROL_TOTAL_COLUMNS[table_name]).cast("double")).alias(
                "control_total"
            ),
        )
        for table_name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
