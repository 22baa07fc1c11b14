"""Commands that run the streaming jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tracklift.cli.common import Commands
from tracklift.operators.validation import ENDPOINTS
from tracklift.streaming.campaigns import PromotionMonitor
from tracklift.streaming.events import DailyEngagementStream, MonthlyHistoryStream
from tracklift.streaming.history import HistoryFeatureStream
from tracklift.streaming.runner import TriggerConfig
from tracklift.streaming.scoring import CandidateScoringStream, RequestStream


def register(commands: Commands) -> None:
    for job, *extra_paths in (
        (stream_monthly_history,),
        (stream_daily_engagement, "tracks_path"),
        (stream_history_features,),
        (stream_promotions,),
        (stream_candidates, "model_path"),
        (stream_requests, "model_path"),
    ):
        command = commands.add(job, "input_path", "output_dir", *extra_paths)
        command.add_argument(
            "--interval",
            help='such as "1 minute"; without it the stream stops once caught up',
        )
        command.add_argument("--files-per-batch", type=int)
        if job is stream_requests:
            command.add_argument("endpoint", choices=ENDPOINTS)


def stream_monthly_history(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a stream of events into monthly history."""
    MonthlyHistoryStream(spark, args.output_dir).start(
        args.input_path, _build_trigger_settings(args)
    ).awaitTermination()


def stream_daily_engagement(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a stream of events into daily engagement per genre."""
    job = DailyEngagementStream(spark, args.output_dir)
    job.start(
        args.input_path, args.tracks_path, _build_trigger_settings(args)
    ).awaitTermination()


def stream_history_features(spark: SparkSession, args: Namespace) -> None:
    """Update history features from a stream of monthly rows."""
    HistoryFeatureStream(spark, args.output_dir).start(
        args.input_path, _build_trigger_settings(args)
    ).awaitTermination()


def stream_promotions(spark: SparkSession, args: Namespace) -> None:
    """Monitor uplift per promotion type from a stream of campaign results."""
    monitor = PromotionMonitor(spark, args.output_dir)
    monitor.start(args.input_path, _build_trigger_settings(args)).awaitTermination()
    monitor.read().show(truncate=False)


def stream_candidates(spark: SparkSession, args: Namespace) -> None:
    """Validate and score a stream of candidates."""
    job = CandidateScoringStream(spark, args.output_dir)
    job.start(
        args.input_path, args.model_path, _build_trigger_settings(args)
    ).awaitTermination()


def stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Process a stream of requests to the score or rank endpoint."""
    job = RequestStream(spark, args.output_dir, args.endpoint)
    job.start(
        args.input_path, args.model_path, _build_trigger_settings(args)
    ).awaitTermination()


def _build_trigger_settings(args: Namespace) -> TriggerConfig:
    return TriggerConfig(args.interval, args.files_per_batch)
