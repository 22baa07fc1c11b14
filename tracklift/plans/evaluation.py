"""Evaluate the models against the baselines, and write the report and its chart tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tracklift.columns import CAMPAIGN_LABELS
from tracklift.execution import in_background, logged, run_concurrently
from tracklift.functions.arms import has_treatment_and_outcome
from tracklift.operators import curves, distributions, lift_metrics, ranking_metrics
from tracklift.operators.approaches import (
    APPROACH_SCORES,
    BASELINES,
    unpivot_approaches,
)
from tracklift.operators.queues import QUEUE_LENGTH, compute_business_impact
from tracklift.operators.relevance import with_relevance
from tracklift.plans import explanation
from tracklift.sources import files
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import create_small_dataframe, get_table_path, write_table

Report = dict[str, Any]

REPORT_FILE = "evaluation_report.json"

_LIFT = "predicted_lift_score"
_TRUTH = CAMPAIGN_LABELS.truth

# Default metrics for an approach with no tracks to rank.
_EMPTY_METRICS = {
    "row_count": 0,
    "qini": 0.0,
    "ndcg_at_10": 0.0,
    "average_precision": 0.0,
    "precision_at_10": 0.0,
}


def evaluate(
    frame: DataFrame, approaches: Sequence[str] = tuple(APPROACH_SCORES)
) -> Report:
    """Evaluate the lift model and other ``approaches`` on the output of ``build_score_frame``, using a single sort.

    Only tracks with a treatment arm, outcome, predicted lift and true effect are included. If the ground truth
    column is absent, the predicted lift is used instead.
    """
    approaches = list(dict.fromkeys(["uplift_model", *approaches]))
    tracks_df = _prepare_evaluation_tracks(frame, approaches)
    return _build_report(
        tracks_df, _compute_curve_points(tracks_df, approaches), approaches
    )


@logged("Evaluation")
def write_evaluation(
    frame: DataFrame,
    output_dir: str,
    extra_sections: Mapping[str, Any] | None = None,
    model_path: str | None = None,
) -> Report:
    """Write the ``evaluate`` report for all approaches, plus a small table per chart under ``charts``.

    If ``model_path`` is given, also write that lift model's feature importances and report the top five.
    """
    spark = frame.sparkSession
    approaches = list(APPROACH_SCORES)
    sections = dict(extra_sections or {})
    if model_path:
        explanation.explain_saved_model(spark, model_path, output_dir)
        sections |= explanation.build_report_sections(spark, output_dir)

    def write_chart(name: str, chart_df: DataFrame) -> None:
        write_table(chart_df, get_table_path(f"{output_dir}/charts", name))

    tracks_df = _prepare_evaluation_tracks(frame, approaches)
    with in_background(spark) as submit:
        submit(
            lambda: write_chart(
                "lift_distribution", distributions.compute_histogram(tracks_df, _LIFT)
            )
        )
        submit(
            lambda: write_chart(
                "lift_scatter",
                distributions.compute_calibration_grid(tracks_df, _LIFT, _TRUTH),
            )
        )
        points_df = materialize(_compute_curve_points(tracks_df, approaches))
        for chart in _build_curve_charts(points_df).items():
            submit(write_chart, *chart)
        report = {**_build_report(tracks_df, points_df, approaches), **sections}
        submit(
            write_chart,
            "approach_comparison",
            build_approach_table(spark, report).coalesce(1),
        )
        submit(
            write_chart,
            "business_metrics",
            _build_business_impact_table(spark, report).coalesce(1),
        )
    files.write_json(spark, f"{output_dir}/{REPORT_FILE}", report)
    return report


def build_approach_table(spark: SparkSession, report: Report) -> DataFrame:
    """Build a table with the Qini coefficient and ranking metrics of each approach in ``report``."""
    return create_small_dataframe(
        spark,
        [
            {"approach": name, **metrics}
            for name, metrics in report["approaches"].items()
        ],
        """approach STRING, row_count BIGINT, qini DOUBLE,
           ndcg_at_10 DOUBLE, average_precision DOUBLE, precision_at_10 DOUBLE""",
    )


def _prepare_evaluation_tracks(
    frame: DataFrame, approaches: Sequence[str]
) -> DataFrame:
    if _TRUTH not in frame.columns:
        frame = frame.withColumn(_TRUTH, col(_LIFT))
    score_cols = [APPROACH_SCORES[name] for name in approaches]
    budget = col("budget_usd").alias("promotion_budget_usd")
    valid_df = frame.filter(has_treatment_and_outcome()).dropna(subset=[_LIFT, _TRUTH])
    return materialize(
        valid_df.select("track_id", *CAMPAIGN_LABELS.names, *score_cols, budget)
    )


def _compute_curve_points(tracks_df: DataFrame, approaches: Sequence[str]) -> DataFrame:
    """Compute each approach's curves and downsample them to chart points, keeping the sums needed for its metrics."""
    unpivoted_df = unpivot_approaches(
        with_relevance(tracks_df),
        approaches,
        ["track_id", *CAMPAIGN_LABELS.names, "relevance"],
    )
    curve_df = curves.compute_uplift_curve(
        unpivoted_df, "score", by=["approach"], sums=["relevance", _TRUTH]
    )
    return curves.downsample_curve(
        lift_metrics.with_calibration_terms(
            ranking_metrics.with_quality_terms(curve_df), "score", _TRUTH
        ),
        values=["fraction", "cumulative_uplift", "random_uplift", f"running_{_TRUTH}"],
        by=["approach"],
        terms=[
            *curves.AREA_TERMS,
            *ranking_metrics.QUALITY_TERMS,
            *lift_metrics.CALIBRATION_TERMS,
        ],
    )


def _build_report(
    tracks_df: DataFrame, points_df: DataFrame, approaches: Sequence[str]
) -> Report:
    metric_aggs = [
        F.max("n").alias("row_count"),
        *curves.curve_area_aggs(),
        *ranking_metrics.ranking_metric_aggs(),
    ]
    metric_rows, errors, impact = run_concurrently(
        tracks_df.sparkSession,
        points_df.groupBy("approach").agg(*metric_aggs).collect,
        tracks_df.agg(*lift_metrics.effect_error_aggs(_LIFT, _TRUTH)).first,
        compute_business_impact(tracks_df).first,
    )
    computed_metrics = {
        row.approach: {metric: row[metric] for metric in _EMPTY_METRICS}
        for row in metric_rows
    }
    approach_metrics = {
        name: computed_metrics.get(name, _EMPTY_METRICS) for name in approaches
    }
    qini = approach_metrics["uplift_model"]["qini"]
    return {
        "uplift": {
            "qini_coefficient": qini,
            "auuc": qini,
            "ite_mae": errors.tau_mae,
            "ite_r2": errors.tau_r2,
        },
        "baselines": {
            name: {"qini": metrics["qini"], "ndcg@10": metrics["ndcg_at_10"]}
            for name, metrics in approach_metrics.items()
            if name in BASELINES
        },
        "ranking": {
            name: {
                "ndcg@10": metrics["ndcg_at_10"],
                "map": metrics["average_precision"],
                "precision@10": metrics["precision_at_10"],
            }
            for name, metrics in approach_metrics.items()
        },
        "business": {
            f"incremental_streams_top{QUEUE_LENGTH}": impact.incremental_streams,
            f"incremental_saves_top{QUEUE_LENGTH}": impact.incremental_saves,
            "promotion_efficiency": impact.promotion_efficiency,
        },
        "approaches": approach_metrics,
    }


def _build_curve_charts(points_df: DataFrame) -> dict[str, DataFrame]:
    lift_points_df = points_df.filter("approach = 'uplift_model'")
    return {
        "qini_curve": points_df.select(
            "approach", "k", "fraction", "cumulative_uplift", "random_uplift"
        ),
        "lift_curve": lift_points_df.select(
            "k", "fraction", curves.cumulative_true_lift().alias("cumulative_true_lift")
        ),
        "lift_calibration": lift_metrics.aggregate_calibration_terms(lift_points_df),
    }


def _build_business_impact_table(spark: SparkSession, report: Report) -> DataFrame:
    metrics = report["business"].items()
    records = [
        {"metric": name, "value": value, "thousands": value / 1000}
        for name, value in metrics
    ]
    return create_small_dataframe(
        spark, records, "metric STRING, value DOUBLE, thousands DOUBLE"
    )
