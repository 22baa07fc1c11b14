"""Promotion queues, shortlists and reports built from stored scores."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.operators import queues
from tracklift.operators.approaches import (
    APPROACH_SCORES,
    build_score_frame,
    join_lift_scores,
)
from tracklift.operators.cleaning import with_counterfactuals
from tracklift.operators.ordering import get_top_n_per_group, with_rank
from tracklift.operators.requests import build_shortlists_from_scores
from tracklift.plans import reporting
from tracklift.plans.evaluation import evaluate
from tracklift.queries.inputs import read_campaigns_and_scores, read_campaigns_with_lift
from tracklift.sources.scratch import materialize, new_run_folder
from tracklift.sources.tables import read_table, read_tables

GENRE_QUEUE_LENGTH = 100
COMPARED_APPROACHES = (
    "uplift_model",
    "ranking_model",
    "historical_streams",
    "engagement_index",
)


def promotion_queue_job(
    spark: SparkSession, data_dir: str, length: int = queues.QUEUE_LENGTH
) -> DataFrame:
    """Write and return the promotion queue.

    Lists the tracks to promote next, ordered by stored ranking score. Only tracks with a campaign and a row in both
    score tables are eligible.
    """
    columns = [
        "track_id",
        "ranking_score",
        "predicted_lift_score",
        "genre",
        "artist_tier",
        "promotion_budget_usd",
    ]
    scored_df = reporting.join_campaign_scores(
        *read_campaigns_and_scores(spark, data_dir)
    ).select(*columns)
    return reporting.write_queue(
        scored_df, new_run_folder(spark, "queue"), length
    ).select("promotion_rank", *columns)


def budget_allocation_job(
    spark: SparkSession, data_dir: str, budget_usd: float | None = None
) -> DataFrame:
    """Rank tracks by predicted incremental streams per dollar and write those that fit within a fixed budget.

    Unlike a fixed-length queue, this accounts for promotion cost. The budget defaults to the past campaign's spend.
    """
    campaigns, lift_scores = read_tables(
        spark, data_dir, "campaigns", "prior_lift_scores"
    )
    return reporting.write_budget_plan(
        campaigns, lift_scores, new_run_folder(spark, "budget"), budget_usd
    )


def dashboard_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables and KPIs, and return the display table.

    The dashboard reads only 50 display rows, a 1,000-row extract and a few metrics, regardless of catalog size.
    """
    tables = read_campaigns_and_scores(spark, data_dir)
    report = evaluate(build_score_frame(*tables), ["ranking_model"])
    return reporting.write_dashboard(
        reporting.join_campaign_scores(*tables),
        report,
        new_run_folder(spark, "dashboard"),
    )


def campaign_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an analysis summary for a run and return its campaign statistics.

    The statistics use exact quartiles. Also writes the promotion rate, the top 10 tracks and the key metrics.
    """
    campaigns, *score_tables = read_campaigns_and_scores(spark, data_dir)
    report = evaluate(
        build_score_frame(campaigns, *score_tables),
        ["ranking_model", "historical_streams"],
    )
    scored_df = reporting.join_campaign_scores(campaigns, *score_tables)
    return reporting.write_analysis(
        campaigns, scored_df, report, new_run_folder(spark, "analysis")
    )


def business_impact_top500(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incremental streams, incremental saves and streams per dollar for the top 500 tracks by predicted lift.

    Measures the model's business value using these tracks' true effects and budgets.
    """
    return queues.compute_business_impact(read_campaigns_with_lift(spark, data_dir))


def business_impact_by_queue_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain and cost of a queue ranked by predicted lift, at up to 1,000 queue lengths.

    Used to decide how many slots to book. The lengths are evenly spaced, and the last covers the whole catalog.
    """
    columns = [
        "track_id",
        "predicted_lift_score",
        "true_ite_streams",
        "promotion_budget_usd",
    ]
    return queues.compute_impact_by_queue_length(
        materialize(read_campaigns_with_lift(spark, data_dir).select(columns))
    )


def queue_overlap_by_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain of each approach's queue and its overlap with the lift model's queue.

    A model only adds value if it selects different tracks than a baseline and those tracks have higher lift.
    """
    score_columns = [APPROACH_SCORES[name] for name in COMPARED_APPROACHES]
    scores_df = build_score_frame(*read_campaigns_and_scores(spark, data_dir)).select(
        "track_id", "t", "true_ite_streams", *score_columns
    )
    return queues.compare_queues(materialize(scores_df), COMPARED_APPROACHES)


def top_candidates_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 catalog tracks by predicted lift in each genre.

    Used when slots are allocated per genre, since large genres would dominate a single global queue. Unscored tracks
    are excluded.
    """
    lift_column = "predicted_lift_score"
    scored_df = join_lift_scores(
        *read_tables(spark, data_dir, "tracks", "prior_lift_scores")
    ).dropna(subset=lift_column)
    ranked_df = get_top_n_per_group(
        scored_df, lift_column, GENRE_QUEUE_LENGTH, "genre_rank", by=["genre"]
    )
    return ranked_df.select(
        "genre", "genre_rank", "track_id", "artist_tier", lift_column
    )


def lift_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored model outputs to non-negative counterfactual records and rank the whole catalog by lift.

    Raw stream predictions can be negative, so both outcomes are clipped at 0 and the lift is adjusted to match.
    Negative lift values are preserved.
    """
    scores = read_table(spark, data_dir, "prior_lift_scores")
    counterfactuals = with_counterfactuals(
        scores, "control_outcome_pred", "predicted_lift_score"
    )
    return with_rank(
        counterfactuals.select("track_id", "mu_1", "mu_0", "tau"), "tau", "rank"
    )


def min_uplift_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shortlist for each ranking request from stored scores, applying its minimum lift and top-k limit.

    Requires no model, but tracks without a stored score cannot be ranked and are excluded.
    """
    return build_shortlists_from_scores(
        *read_tables(spark, data_dir, "score_requests", "prior_lift_scores")
    )
