"""Test the CLI stages individually, with each stage reading the previous stage's output."""

import json

import pytest

from tests.support import assert_same_rows, load, rank_correlation, run_sql
from tracklift import cli
from tracklift.queries import get_sql_definition
from tracklift.streaming.history import HistoryFeatureStream


@pytest.fixture
def tracklift(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run(command: str) -> str:
        capsys.readouterr()
        cli.main(command.split())
        return capsys.readouterr().out

    return run


def test_individual_stages_run_end_to_end(tracklift, tiny_dir, tmp_path):
    campaigns_path = f"{tiny_dir}/campaigns.parquet"
    lift_path = tmp_path / "lift/ite_predictions.parquet"
    input_args = (
        f"{campaigns_path} {lift_path} {tmp_path}/ranking/ranking_scores.parquet"
    )

    tracklift(f"etl {tiny_dir} {tmp_path}/features")
    tracklift(
        f"train-lift {tmp_path}/features {tmp_path}/lift --learner s_learner --estimator linear"
    )
    tracklift(
        f"train-rankers {tmp_path}/features {lift_path} {tmp_path}/ranking --truth {campaigns_path} --ranker-trees 1"
    )
    tracklift(f"queue {input_args} {tmp_path} --length 7")
    report = json.loads(
        tracklift(f"evaluate {input_args} {tmp_path} --model {tmp_path}/lift/s_learner")
    )

    ranked_ids = load(tmp_path / "ranking", "ranking_scores").track_id
    assert (
        load(tmp_path, "top_promotion_candidates").track_id.tolist()
        == ranked_ids[:7].tolist()
    )
    assert (
        json.loads(tracklift(f"model-info {tmp_path}/ranking/pairwise"))["settings"][
            "trees"
        ]
        == 1
    )
    assert (
        report["ranking"]["ranking_model"]["map"]
        > report["ranking"]["historical_streams"]["map"]
    )
    importance = (
        load(tmp_path / "evaluation", "feature_importance")
        .set_index("feature")
        .importance
    )
    assert report["feature_importance_top5"] == importance.nlargest(5).to_dict()
    assert report["feature_importance_method"]["part"] == "pooled_outcome"


def test_train_rankers_uses_custom_label_column(tracklift, tiny_dir, tmp_path):
    labels = (
        load(tiny_dir, "tracks")
        .eval("obscurity = -artist_popularity_score")[["track_id", "obscurity"]]
        .fillna(0)
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    options = (
        f"--truth {tmp_path}/labels.parquet --label obscurity --ranker-estimator linear"
    )

    tracklift(f"etl {tiny_dir} {tmp_path}/features")
    tracklift(
        f"train-rankers {tmp_path}/features {tiny_dir}/prior_lift_scores.parquet {tmp_path} {options}"
    )

    scores = load(tmp_path, "ranking_scores")
    assert json.loads((tmp_path / "manifest.json").read_text())["target"] == "obscurity"
    assert rank_correlation(scores.ranking_score, scores.obscurity) > 0.7


def test_refresh_reuses_saved_models_from_full_feature_run(
    tracklift, tiny_dir, tmp_path
):
    with pytest.raises(SystemExit):
        tracklift(f"refresh {tiny_dir} {tmp_path}")
    tracklift(
        f"run {tiny_dir} {tmp_path} --feature-list full --estimator linear --ranker-estimator linear"
    )
    model_json = (tmp_path / "uplift/x_learner/model.json").read_text()

    unchanged_counts = json.loads(
        tracklift(f"refresh {tiny_dir} {tmp_path} --queue-length 30")
    )
    (tmp_path / "ranking/ranking_scores.parquet/_SUCCESS").unlink()
    updated_counts = json.loads(
        tracklift(f"refresh {tiny_dir} {tmp_path} --queue-length 30 --from-month 4")
    )

    changes = load(tmp_path, "queue_changes").sort_values("catalog_rank")
    assert "promotion_type" in json.loads(model_json)["feature_columns"]
    assert (tmp_path / "uplift/x_learner/model.json").read_text() == model_json
    assert unchanged_counts == {"stayed": 30, "outside": len(changes) - 30}
    assert (
        updated_counts["entered"]
        == updated_counts["left"]
        == (changes.previous_rank[:30] > 30).sum()
        > 0
    )
    assert (
        load(tmp_path, "top_promotion_candidates").track_id.tolist()
        == changes.track_id[:30].tolist()
    )
    assert (
        load(tmp_path / "ranking", "ranking_scores").track_id.tolist()
        == changes.track_id.tolist()
    )


def test_smaller_budget_overwrites_plan_with_its_prefix(tracklift, tiny_dir, tmp_path):
    command = f"budget {tiny_dir}/campaigns.parquet {tiny_dir}/prior_lift_scores.parquet {tmp_path}"
    tracklift(command)
    full_plan = load(tmp_path, "funded_tracks")

    tracklift(f"{command} --usd {full_plan.cumulative_cost_usd[4]}")

    assert full_plan.roi_rank.tolist() == list(range(1, len(full_plan) + 1))
    assert (
        load(tmp_path, "funded_tracks").track_id.tolist()
        == full_plan.track_id[:5].tolist()
    )


def test_custom_feature_model_requires_only_its_features_to_score(
    tracklift, tiny_dir, tmp_path
):
    renamed = load(tiny_dir, "campaign_observations").rename(
        columns={"genre": "style", "danceability": "tempo"}
    )
    renamed.to_parquet(tmp_path / "observations.parquet")
    renamed[["tempo", "style", "track_id"]].to_csv(
        tmp_path / "candidates.csv", index=False
    )
    (tmp_path / "options").write_text(
        "--categorical=style\n--numeric=tempo\n--estimator=linear\n--no-stratify\n"
    )

    train_output = tracklift(
        f"train {tmp_path}/observations.parquet {tmp_path} --test-share 0.5 @{tmp_path}/options"
    )
    tracklift(
        f"rank {tmp_path}/candidates.csv {tmp_path}/best.parquet {tmp_path}/model --top-k 5"
    )

    assert train_output == tracklift(f"metrics {tmp_path}")
    assert json.loads(train_output)["test_size"] - json.loads(train_output)[
        "train_size"
    ] in (0, 1)
    assert load(tmp_path, "best")["rank"].tolist() == [1, 2, 3, 4, 5]


def test_analyze_runs_query_by_name(spark, tracklift, odd_dir, tmp_path):
    tracklift(f"analyze lift_histogram {odd_dir} --output {tmp_path}/bins")

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bins"),
        run_sql(get_sql_definition("lift_histogram"), odd_dir),
    )


def test_sql_queries_published_store_but_cannot_overwrite_it(
    tracklift, tiny_dir, tmp_path
):
    sql_args = [
        "sql",
        f"{tmp_path}/store",
        "SELECT track_id FROM track_features",
        "--output",
    ]
    tracklift(f"publish {tiny_dir} {tmp_path}/store --buckets 2")

    with pytest.raises(SystemExit):
        cli.main([*sql_args, f"{tmp_path}/store/track_features"])
    cli.main([*sql_args, f"{tmp_path}/answer.parquet"])

    assert len(list(tmp_path.glob("store/track_features/part-*"))) == 2
    assert len(load(tmp_path, "answer")) == len(load(tiny_dir, "tracks"))


def test_audit_and_validate_print_row_counts(tracklift, odd_dir, tmp_path):
    audit = json.loads(tracklift(f"audit {odd_dir}"))
    validation_counts = json.loads(
        tracklift(f"validate {odd_dir}/candidate_tracks.parquet {tmp_path}")
    )

    assert audit["tracks_rows"] == len(load(odd_dir, "tracks"))
    assert validation_counts == {
        name: len(load(tmp_path, f"{name}_candidates"))
        for name in ("valid", "rejected")
    }


def test_stream_without_interval_processes_available_data_and_stops(
    spark, tracklift, odd_dir, tmp_path
):
    tracklift(
        f"stream-history-features {odd_dir}/engagement_history.parquet {tmp_path}"
    )

    expected = run_sql(get_sql_definition("stream_history_features"), odd_dir)
    assert_same_rows(HistoryFeatureStream(spark, str(tmp_path)).read(), expected)


def test_missing_model_prints_error_and_exits_nonzero(
    tracklift, tiny_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        tracklift(
            f"score {tiny_dir}/candidate_tracks.parquet {tmp_path}/scores {tmp_path}/model"
        )

    assert exc_info.value.code == 1
    assert "tracklift: No trained model" in capsys.readouterr().err
