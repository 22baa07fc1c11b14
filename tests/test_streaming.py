"""Check that streaming jobs match batch results after incremental input, a mid-batch failure and a restart."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.support import assert_same_rows, load, run_sql
from tracklift.models.artifacts import MissingModelError
from tracklift.models.learners import LiftModel
from tracklift.models.scoring import score_candidates
from tracklift.operators.events import EVENT_TYPES
from tracklift.operators.validation import validate_candidates
from tracklift.queries import get_sql_definition
from tracklift.sources.incremental import AppendOnlyTable
from tracklift.sources.tables import read_table, get_table_path
from tracklift.streaming.campaigns import PromotionMonitor
from tracklift.streaming.events import DailyEngagementStream, MonthlyHistoryStream
from tracklift.streaming.history import HistoryFeatureStream
from tracklift.streaming.runner import TriggerConfig
from tracklift.streaming.scoring import CandidateScoringStream, RequestStream


@pytest.fixture
def feed_with_a_crash(tmp_path, monkeypatch):
    """Return a helper that streams a table as three files, fails after the second batch's first write, and restarts."""

    def run_with_failure(job, table: str, *job_args: str) -> None:
        rows = made_up.make_edge_case_tables()[table]
        input_dir = tmp_path / f"inbox-{Path(job.output_dir).name}"
        original_append = AppendOnlyTable.append
        attempt_counter = count()

        def append_then_fail_once(self, df, batch):
            original_append(self, df, batch)
            if (
                batch == 1
                and self.path.startswith(job.output_dir)
                and next(attempt_counter) == 0
            ):
                raise OSError("lost the machine")

        def run_stream():
            job.start(
                str(input_dir), *job_args, TriggerConfig(files_per_batch=1)
            ).awaitTermination()

        for file_index in range(2):
            made_up.write_rows(
                input_dir / f"{file_index}.parquet", table, rows[file_index::3]
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the machine"
        ):
            patch.setattr(AppendOnlyTable, "append", append_then_fail_once)
            run_stream()
        made_up.write_rows(input_dir / "2.parquet", table, rows[2::3])
        run_stream()

    return run_with_failure


@pytest.mark.parametrize(
    ("job_type", "table", "definition"),
    [
        (HistoryFeatureStream, "engagement_history", "stream_history_features"),
        (PromotionMonitor, "campaigns", "stream_promotion_monitor"),
    ],
)
def test_stateful_aggregates(
    spark, odd_dir, tmp_path, feed_with_a_crash, job_type, table, definition
):
    job = job_type(spark, str(tmp_path / "out"))

    feed_with_a_crash(job, table)

    assert_same_rows(job.read(), run_sql(get_sql_definition(definition), odd_dir))


def test_monthly_history_matches_sql_and_quarantines_invalid_events(
    spark, odd_dir, tmp_path, feed_with_a_crash
):
    job = MonthlyHistoryStream(spark, str(tmp_path / "out"))
    events = load(odd_dir, "listening_events").drop_duplicates("event_id")
    is_invalid = (
        events.track_id.isna()
        | events.event_ts.isna()
        | ~events.event_type.isin(EVENT_TYPES.values())
    )

    feed_with_a_crash(job, "listening_events")

    assert_same_rows(
        job.read(), run_sql(get_sql_definition("stream_monthly_history"), odd_dir)
    )
    assert sorted(job.rejected.read().toPandas().event_id) == sorted(
        events.event_id[is_invalid]
    )


def test_daily_engagement(spark, odd_dir, tmp_path, feed_with_a_crash):
    job = DailyEngagementStream(spark, str(tmp_path / "out"))

    feed_with_a_crash(job, "listening_events", get_table_path(odd_dir, "tracks"))

    assert_same_rows(
        job.read(), run_sql(get_sql_definition("stream_daily_engagement"), odd_dir)
    )


@pytest.mark.parametrize(
    ("job_type", "lookups"),
    [(MonthlyHistoryStream, []), (DailyEngagementStream, ["tracks"])],
)
def test_event_ids_are_stored_in_checkpoint_state(
    spark, odd_dir, tmp_path, job_type, lookups
):
    events = load(odd_dir, "listening_events").dropna(subset=["track_id", "event_ts"])
    paths = [get_table_path(odd_dir, name) for name in ("listening_events", *lookups)]

    job_type(spark, str(tmp_path)).start(*paths).awaitTermination()

    state = (
        spark.read.format("statestore")
        .load(str(tmp_path / "_checkpoint"))
        .select("key.event_id")
        .toPandas()
    )
    assert set(state.event_id) >= set(
        events.event_id[events.event_type.isin(EVENT_TYPES.values())]
    )
    assert not (tmp_path / "event_ids").exists()


def test_streaming_candidate_scores_match_batch_scores(
    spark, odd_dir, model_path, tmp_path, feed_with_a_crash
):
    job = CandidateScoringStream(spark, str(tmp_path / "out"))
    validated_df = validate_candidates(read_table(spark, odd_dir, "candidate_tracks"))
    expected_df = score_candidates(
        LiftModel.load(spark, model_path), validated_df.where("is_valid")
    )

    feed_with_a_crash(job, "candidate_tracks", model_path)

    assert_same_rows(
        job.read(), expected_df.drop("is_valid", "failed_fields"), tolerance=0
    )
    assert_same_rows(
        job.rejected.read(), validated_df.where("NOT is_valid").drop("is_valid")
    )


@pytest.mark.parametrize(("endpoint", "other"), [("score", "rank"), ("rank", "score")])
def test_each_request_is_answered_or_rejected_exactly_once(
    spark, odd_dir, model_path, tmp_path, feed_with_a_crash, endpoint, other
):
    job = RequestStream(spark, str(tmp_path / "out"), endpoint)
    validation_results = run_sql(
        get_sql_definition("request_validation"), odd_dir
    ).to_pandas()
    requests = (
        load(odd_dir, "score_requests")
        .drop_duplicates("request_id")
        .merge(validation_results)
        .set_index("request_id")
    )
    requests = requests[requests.endpoint != other]

    feed_with_a_crash(job, "score_requests", model_path)

    responses = job.read().toPandas()
    expected_counts = requests.entry_count.where(requests.status == "ok", 0)
    if endpoint == "rank":
        # All valid entries in the synthetic requests have the same features, and hence the same lift.
        meets_min_uplift = ~(requests.min_uplift > max(responses.tau.max(), 0))
        expected_counts = (
            expected_counts.astype(float)
            .clip(upper=requests.top_k)
            .where(meets_min_uplift, 0)
        )
    assert (
        responses.groupby("request_id").size().to_dict()
        == expected_counts[expected_counts > 0].to_dict()
    )
    assert sorted(job.rejected.read().toPandas().request_id) == sorted(
        requests.index[requests.status != "ok"]
    )


def test_min_uplift_truncates_ranked_response(spark, tiny_dir, model_path, tmp_path):
    valid_df = validate_candidates(
        read_table(spark, tiny_dir, "candidate_tracks")
    ).where("is_valid")
    scores = score_candidates(LiftModel.load(spark, model_path), valid_df).toPandas()
    lifts = sorted(scores.incremental_lift, reverse=True)
    request = {
        "endpoint": "rank",
        "min_uplift": lifts[6],
        "track_list": valid_df.toArrow().to_pylist(),
    }
    requests = [{**request, "request_id": top_k, "top_k": top_k} for top_k in (3, 20)]
    made_up.write_rows(tmp_path / "inbox/0.parquet", "score_requests", requests)
    job = RequestStream(spark, str(tmp_path / "out"), "rank")

    job.start(str(tmp_path / "inbox"), model_path).awaitTermination()

    responses = (
        job.read()
        .toPandas()
        .sort_values("rank")
        .groupby("request_id")
        .tau.agg(list)
        .to_dict()
    )
    assert lifts[6] > lifts[7] > 0
    assert responses == {3: lifts[:3], 20: lifts[:7]}


def test_missing_model_raises_before_stream_starts(spark, odd_dir, tmp_path):
    job = CandidateScoringStream(spark, str(tmp_path / "out"))

    with pytest.raises(MissingModelError):
        job.start(
            get_table_path(odd_dir, "candidate_tracks"), str(tmp_path / "no-model")
        )
    assert not (tmp_path / "out").exists()
