"""Reporting outputs for a pipeline run: the promotion queue, dashboard tables and analysis summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracklift.execution import run_concurrently
from tracklift.operators.approaches import join_lift_scores
from tracklift.operators.budget import allocate_budget
from tracklift.operators.distributions import describe_columns
from tracklift.operators.queues import QUEUE_LENGTH, build_promotion_queue
from tracklift.plans.evaluation import Report
from tracklift.sources import files
from tracklift.sources.tables import get_available_columns, get_table_path, write_table

DISPLAY_ROWS = 50
EXTRACT_ROWS = 1000
PREVIEW_ROWS = 10

# Campaign columns included in queues and extracts.
DISPLAY_CAMPAIGN_COLUMNS = (
    "genre",
    "artist_tier",
    "t",
    "streams",
    "historical_streams",
    "promotion_budget_usd",
)

# Columns for the dashboard table, the queue preview and the campaign summary, respectively.
DISPLAY_COLUMNS = (
    "track_id",
    "promotion_rank",
    "ranking_score",
    "predicted_lift_score",
    "genre",
    "artist_tier",
    "streams",
    "historical_streams",
)
PREVIEW_COLUMNS = (
    "track_id",
    "promotion_rank",
    "predicted_lift_score",
    "ranking_score",
    "genre",
)
SUMMARY_COLUMNS = ("promoted", "streams", "true_ite_streams")


def join_campaign_scores(
    campaigns: DataFrame, lift_scores: DataFrame, ranking_scores: DataFrame
) -> DataFrame:
    """Inner join the campaign display columns with the lift and ranking scores on ``track_id``."""
    campaigns_with_lift = join_lift_scores(
        campaigns.select(
            "track_id", *get_available_columns(campaigns, DISPLAY_CAMPAIGN_COLUMNS)
        ),
        lift_scores,
    )
    return campaigns_with_lift.join(
        ranking_scores.select("track_id", "ranking_score"), "track_id"
    )


def write_queue(
    scored_tracks: DataFrame, output_dir: str, length: int = QUEUE_LENGTH
) -> DataFrame:
    """Overwrite ``top_promotion_candidates`` with the top ``length`` tracks, and return them."""
    return write_table(
        build_promotion_queue(scored_tracks, length),
        get_table_path(output_dir, "top_promotion_candidates"),
    )


def write_budget_plan(
    campaigns: DataFrame,
    lift_scores: DataFrame,
    output_dir: str,
    budget_usd: float | None = None,
) -> DataFrame:
    """Overwrite ``funded_tracks`` with the tracks within budget, in rank order, and return the full allocation."""
    allocation = allocate_budget(campaigns, lift_scores, budget_usd)
    write_table(
        allocation.filter("is_funded"), get_table_path(output_dir, "funded_tracks")
    )
    return allocation


def write_dashboard(
    scored_tracks: DataFrame, report: Report, output_dir: str
) -> DataFrame:
    """Write ``dashboard_sample`` (the best 1,000), ``display_table`` (its first 50) and ``headline.json``.

    Returns the display table, which leaves out any of its columns that ``scored`` lacks.
    """
    extract = write_table(
        build_promotion_queue(scored_tracks, EXTRACT_ROWS),
        get_table_path(output_dir, "dashboard_sample"),
    )
    display_table = extract.filter(col("promotion_rank") <= DISPLAY_ROWS).select(
        get_available_columns(extract, DISPLAY_COLUMNS)
    )
    headline_metrics = {
        "qini": report["uplift"]["qini_coefficient"],
        "auuc": report["uplift"]["auuc"],
        "ite_r2": report["uplift"]["ite_r2"],
        "ndcg@10": report["ranking"]["ranking_model"]["ndcg@10"],
        "incremental_streams": report["business"][
            f"incremental_streams_top{QUEUE_LENGTH}"
        ],
    }
    if "held_out" in report:
        headline_metrics["held_out_ndcg@10"] = report["held_out"]["ranking_model"][
            "ndcg_at_10"
        ]
    files.write_json(
        scored_tracks.sparkSession, f"{output_dir}/headline.json", headline_metrics
    )
    return write_table(display_table, get_table_path(output_dir, "display_table"))


def write_analysis(
    campaigns: DataFrame, scored_tracks: DataFrame, report: Report, output_dir: str
) -> DataFrame:
    """Write and return ``campaign_summary``. Promotion rate, best tracks and key metrics go to ``analysis.json``."""
    spark = campaigns.sparkSession
    top_tracks = build_promotion_queue(scored_tracks, PREVIEW_ROWS)
    summary_path = get_table_path(output_dir, "campaign_summary")
    summary, preview = run_concurrently(
        spark,
        lambda: write_table(
            describe_columns(
                campaigns, get_available_columns(campaigns, SUMMARY_COLUMNS)
            ),
            summary_path,
        ),
        top_tracks.select(get_available_columns(top_tracks, PREVIEW_COLUMNS)).collect,
    )
    analysis = {
        "promotion_rate": summary.filter("column_name = 'promoted'").first().mean_value,
        "top_candidates": [row.asDict() for row in preview],
        "uplift_qini": report["uplift"]["qini_coefficient"],
        "ranking_ndcg@10": report["ranking"]["ranking_model"]["ndcg@10"],
        "historical_ndcg@10": report["ranking"]["historical_streams"]["ndcg@10"],
    }
    files.write_json(spark, f"{output_dir}/analysis.json", analysis)
    return summary
