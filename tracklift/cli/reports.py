"""Commands that report on stored scores and campaigns."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tracklift import queries
from tracklift.cli.common import (
    Commands,
    add_output_option,
    read_input,
    show,
    write_or_show,
)
from tracklift.operators.approaches import build_score_frame
from tracklift.operators.queues import QUEUE_LENGTH
from tracklift.plans import evaluation, reporting

_SCORED_INPUTS = ("campaigns_path", "lift_scores_path", "ranking_scores_path")


def register(commands: Commands) -> None:
    commands.add(queue, *_SCORED_INPUTS, "output_dir").add_argument(
        "--length", type=int, default=QUEUE_LENGTH
    )
    command = commands.add(budget, "campaigns_path", "lift_scores_path", "output_dir")
    command.add_argument(
        "--usd",
        type=float,
        help="the budget; by default what the promoted campaigns cost",
    )
    command = commands.add(evaluate, *_SCORED_INPUTS, "output_dir")
    command.add_argument(
        "--model",
        help="a saved lift model whose feature importance goes into the report",
    )
    command = commands.add(analyze)
    command.add_argument(
        "analysis",
        choices=sorted(queries.get_available_queries()),
        metavar="analysis",
        help="one of %(choices)s",
    )
    command.add_argument("data_dir")
    add_output_option(command)


def queue(spark: SparkSession, args: Namespace) -> None:
    """Write the promotion queue from stored scores."""
    reporting.write_queue(
        reporting.join_campaign_scores(*_read_campaigns_and_scores(spark, args)),
        args.output_dir,
        args.length,
    )


def budget(spark: SparkSession, args: Namespace) -> None:
    """Write the tracks that fit within a fixed budget, ranked by incremental streams per dollar."""
    campaigns = read_input(spark, args.campaigns_path, "campaigns")
    lift_scores = read_input(spark, args.lift_scores_path, "prior_lift_scores")
    reporting.write_budget_plan(campaigns, lift_scores, args.output_dir, args.usd)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Write the evaluation report, dashboard tables and analysis summary for stored scores."""
    campaigns, *scores = _read_campaigns_and_scores(spark, args)
    evaluation_df = build_score_frame(campaigns, *scores)
    report = evaluation.write_evaluation(
        evaluation_df, f"{args.output_dir}/evaluation", model_path=args.model
    )
    scored_df = reporting.join_campaign_scores(campaigns, *scores)
    reporting.write_dashboard(scored_df, report, f"{args.output_dir}/dashboard")
    reporting.write_analysis(
        campaigns, scored_df, report, f"{args.output_dir}/analysis"
    )
    show(report)


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in analysis on a directory of tables."""
    write_or_show(
        queries.get_available_queries()[args.analysis](spark, args.data_dir), args
    )


def _read_campaigns_and_scores(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        read_input(spark, args.campaigns_path, "campaigns"),
        read_input(spark, args.lift_scores_path, "prior_lift_scores"),
        read_input(spark, args.ranking_scores_path, "prior_ranking_scores"),
    ]
