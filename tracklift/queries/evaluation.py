"""Evaluation queries for the stored lift and ranking scores."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.functions.arms import has_treatment_and_outcome
from tracklift.operators import curves, distributions, lift_metrics, ranking_metrics
from tracklift.operators.approaches import (
    APPROACH_SCORES,
    build_score_frame,
    unpivot_approaches,
)
from tracklift.operators.relevance import with_relevance
from tracklift.plans.evaluation import build_approach_table, write_evaluation
from tracklift.queries.inputs import (
    read_campaigns_and_scores,
    read_campaigns_with_lift,
    read_campaigns_with_ranking,
)
from tracklift.sources.scratch import materialize, new_run_folder
from tracklift.sources.tables import read_table

CHARTED_APPROACHES = ("uplift_model", "historical_streams", "engagement_index")

_LIFT = "predicted_lift_score"
_TRUTH = "true_ite_streams"


def baseline_score_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model scores, baseline scores, outcome and budget for each track.

    This is the base table for evaluation. A missing ranking score falls back to the predicted lift and sets
    ``used_fallback``.
    """
    return build_score_frame(*read_campaigns_and_scores(spark, data_dir)).select(
        "track_id",
        "t",
        "streams",
        _LIFT,
        "ranking_score",
        "used_fallback",
        "historical_streams",
        "engagement_index",
        "engagement_prediction",
        "budget_usd",
    )


def evaluation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full evaluation report and return Qini and ranking metrics for each approach.

    Compares the lift and ranking models against popularity baselines. All approaches are evaluated on the same tracks:
    those with a treatment assignment, an outcome, a lift score and a true effect.
    """
    scores_df = build_score_frame(*read_campaigns_and_scores(spark, data_dir))
    return build_approach_table(
        spark, write_evaluation(scores_df, new_run_folder(spark, "evaluation"))
    )


def uplift_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Qini, normalized AUUC, mean lift and error metrics for the stored lift scores.

    Returns a single row for comparing model versions. Qini and AUUC require only observed outcomes; the error metrics
    cover tracks with a known true effect.
    """
    scorecard = lift_metrics.compute_scorecard(
        _load_valid_campaigns(spark, data_dir, _LIFT, _TRUTH), _LIFT
    )
    return scorecard.drop("uplift_at_10pct", "uplift_at_20pct")


def uplift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative uplift curve and its random-targeting baseline, with one point per track.

    The gap above the baseline is the gain from promoting tracks in score order. Unscored tracks sort last.
    """
    curve = curves.compute_uplift_curve(
        _load_valid_campaigns(spark, data_dir, _LIFT), _LIFT
    )
    return curve.select(
        "k", "track_id", "fraction", "cumulative_uplift", "random_uplift"
    )


def qini_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the uplift curves of the lift model and two baselines to at most 1,000 points each.

    One point per track is too many to plot. The sampled points are evenly spaced and exact: each aggregates all
    preceding tracks.
    """
    value_columns = ["fraction", "cumulative_uplift", "random_uplift"]
    return curves.downsample_curve(
        _compute_approach_curves(spark, data_dir), value_columns, by=["approach"]
    ).drop("n")


def uplift_at_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed uplift in the top 10%, 20%, ..., 100% for the lift model and two baselines.

    For a good ranking, uplift starts high and decreases. At 100%, all approaches equal the unadjusted difference
    between treatment and control.
    """
    return curves.select_points_at_percents(
        _compute_approach_curves(spark, data_dir), range(10, 101, 10)
    ).selectExpr(
        "approach",
        "top_percent",
        "k AS targeted",
        "treated_count",
        "control_count",
        "observed_uplift",
    )


def qini_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift model's Qini separately for each genre.

    A value near or below 0 means the model is no better than random targeting within that genre.
    """
    return lift_metrics.compute_qini_by_segment(
        _load_valid_campaigns(spark, data_dir, _LIFT, "genre"), _LIFT, ["genre"]
    )


def approx_uplift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift curve at 100 approximate score quantiles, for choosing a targeting threshold.

    Avoids sorting the rows. All tracks tied at a cutoff are targeted, as they would be with a threshold.
    """
    return curves.compute_uplift_by_score_cutoff(
        _load_valid_campaigns(spark, data_dir, _LIFT), _LIFT
    )


def true_lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative true effect over tracks ranked by predicted lift.

    Unlike the uplift curve, it has no selection bias but requires ground truth. The last point equals the mean effect.
    """
    curve = curves.compute_true_lift_curve(
        _load_lift_with_ground_truth(spark, data_dir), _LIFT
    )
    return curve.select("k", "track_id", "fraction", "cumulative_true_lift")


def lift_calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and true lift by prediction decile.

    A model can rank tracks well and still overestimate lift, which matters when budgets are based on its predictions.
    """
    return lift_metrics.compute_calibration_deciles(
        _load_lift_with_ground_truth(spark, data_dir), _LIFT
    )


def lift_calibration_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50 x 50 histogram of predicted versus true lift.

    Replaces a scatter plot and shows outliers that decile means hide.
    """
    return distributions.compute_calibration_grid(
        _load_lift_with_ground_truth(spark, data_dir), _LIFT, _TRUTH
    )


def lift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of predicted lift with 50 equal-width bins.

    A spike indicates a default score. Bins below 0 count the tracks with a predicted negative treatment effect.
    """
    return distributions.compute_histogram(
        read_table(spark, data_dir, "prior_lift_scores"), _LIFT
    )


def precision_at_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each relevant track in the stored ranking.

    The mean of these precisions is the average precision. The curve shows how precision drops as the queue grows.
    """
    return ranking_metrics.compute_precision_at_hits(
        _load_labelled_ranking(spark, data_dir), "ranking_score"
    )


def ranking_quality_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nDCG, average precision and precision of the stored ranking separately for each genre.

    Relevant tracks are the catalog-wide top quartile by true effect, so a low-lift genre may have no relevant tracks
    and score 0.
    """
    return ranking_metrics.compute_ranking_metrics(
        _load_labelled_ranking(spark, data_dir, "genre"), "ranking_score", by=["genre"]
    )


def _load_valid_campaigns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    valid_df = read_campaigns_with_lift(spark, data_dir).filter(
        has_treatment_and_outcome()
    )
    return materialize(valid_df.select("track_id", "t", "streams", *columns))


def _load_lift_with_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_campaigns_with_lift(spark, data_dir)
        .select("track_id", _LIFT, _TRUTH)
        .dropna(subset=_TRUTH)
    )


def _compute_approach_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = _load_valid_campaigns(
        spark, data_dir, *(APPROACH_SCORES[name] for name in CHARTED_APPROACHES)
    )
    unpivoted_df = unpivot_approaches(
        campaigns, CHARTED_APPROACHES, ["track_id", "t", "streams"]
    )
    return curves.compute_uplift_curve(unpivoted_df, "score", by=["approach"])


def _load_labelled_ranking(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    ground_truth_df = read_campaigns_with_ranking(spark, data_dir).dropna(subset=_TRUTH)
    return with_relevance(
        materialize(
            ground_truth_df.select("track_id", "ranking_score", _TRUTH, *columns)
        )
    )
