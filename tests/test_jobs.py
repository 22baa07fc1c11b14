"""Test batch job outputs, rerun behavior and handling of invalid input."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests import made_up
from tests.support import assert_same_rows, load, run_sql
from tracklift import __version__, cli
from tracklift.functions.arms import has_treatment_and_outcome
from tracklift.models.artifacts import MissingModelError
from tracklift.operators.approaches import build_score_frame
from tracklift.operators.curves import compute_true_lift_curve
from tracklift.operators.history import (
    HISTORY_FEATURES,
    summarize_history,
    with_history_features,
)
from tracklift.operators.lift_metrics import compute_calibration_deciles
from tracklift.operators.scaling import FeatureStatistics
from tracklift.plans import (
    evaluation,
    feature_etl,
    history_upkeep,
    lift_training,
    reporting,
    scoring,
)
from tracklift.queries import get_sql_definition
from tracklift.queries.inputs import read_campaigns_and_scores
from tracklift.sources.feature_store import MissingTableError
from tracklift.sources.incremental import UpsertTable
from tracklift.sources.tables import MissingColumnsError, read_table, read_tables


def read_json(path: Path) -> dict:
    return json.loads(path.read_text())


class TestFeatureEtl:
    def test_rerun_overwrites_partial_outputs(self, spark, odd_dir, tmp_path):
        made_up.write_rows(
            tmp_path / "promotion_features.parquet/part-0.parquet",
            "tracks",
            [{"track_id": "stale"}],
        )
        with pytest.raises(MissingTableError, match="promotion_features"):
            feature_etl.read_feature_tables(spark, str(tmp_path))

        cli.main(["etl", odd_dir, str(tmp_path)])

        feature_tables = feature_etl.read_feature_tables(spark, str(tmp_path))
        statistics = FeatureStatistics.load(
            spark, str(tmp_path / feature_etl.STATISTICS_FILE)
        )
        for name in ("promotion_features", "engagement_features"):
            assert_same_rows(
                feature_tables[name], run_sql(get_sql_definition(name), odd_dir)
            )
        assert_same_rows(
            statistics.to_table(spark),
            run_sql(get_sql_definition("normalization_stats"), odd_dir),
        )

    def test_duplicate_track_id_fails_before_writing(self, spark, tmp_path):
        tables = made_up.make_edge_case_tables()
        raw_dir = made_up.write_tables(
            tmp_path, {**tables, "tracks": tables["tracks"] + tables["tracks"][:1]}
        )

        with pytest.raises(ValueError, match="repeats track_id 'T00'"):
            feature_etl.run_feature_etl(spark, raw_dir, str(tmp_path / "out"))
        assert not (tmp_path / "out").exists()


class TestHistoryUpkeep:
    def test_reloading_month_overwrites_only_its_partition(self, spark, tmp_path):
        def write_delivery(name: str, month: str, streams: list[int]) -> str:
            rows = [
                {"track_id": "a", "month": month, "month_index": 0, "streams": count}
                for count in streams
            ]
            made_up.write_rows(tmp_path / name, "engagement_history", rows)
            return str(tmp_path / name)

        history_path = str(tmp_path / "history")
        initial_paths = [
            write_delivery("jan.parquet", "2026-01", [1, 1]),
            write_delivery("feb.parquet", "2026-02", [2]),
        ]
        history_upkeep.load_monthly_deliveries(spark, initial_paths, history_path)
        pd.read_parquet(write_delivery("fix.parquet", "2026-02", [7])).iloc[
            :, ::-1
        ].to_csv(tmp_path / "fix.csv", index=False)

        history_df = history_upkeep.load_monthly_deliveries(
            spark, [str(tmp_path / "fix.csv")], history_path
        )

        assert sorted(history_df.select("month", "streams").collect()) == [
            ("2026-01", 1),
            ("2026-01", 1),
            ("2026-02", 7),
        ]

    def test_overlapping_repeated_and_interrupted_merges_count_events_once(
        self, spark, odd_dir, tmp_path, monkeypatch
    ):
        history_df, events_df = read_tables(
            spark, odd_dir, "engagement_history", "listening_events"
        )
        store = history_upkeep.MergedHistory(spark, str(tmp_path))
        store.start_from(history_df)
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(UpsertTable, "upsert", lambda *_: 1 / 0)
            store.merge(events_df.where("event_id < 250"))

        store.merge(events_df.where("event_id > 150"))
        merged = store.read().toArrow()
        store.start_from(history_df)
        store.merge(events_df)

        expected = run_sql(get_sql_definition("history_merge_from_events"), odd_dir)
        assert_same_rows(
            merged.drop_columns("merge_action"), expected.drop_columns("merge_action")
        )
        assert_same_rows(store.read(), merged)

    def test_incremental_refresh_matches_rebuild_and_timestamps_only_changed_rows(
        self, spark, odd_dir, tmp_path
    ):
        tracks_df, history_df = read_tables(
            spark, odd_dir, "tracks", "engagement_history"
        )
        store = history_upkeep.HistoryFeatureStore(spark, str(tmp_path))
        is_late = expr("month_index = -1 OR (month_index = 2 AND likes <=> 3)")
        store.refresh(history_df.where(~is_late), tracks_df, delivery=1)
        before = store.read().toPandas().set_index("track_id").feature_updated_at

        for _ in range(2):
            store.refresh(history_df.where(is_late), tracks_df, delivery=2)

        after = store.read().toPandas().set_index("track_id")
        rebuilt_df = with_history_features(summarize_history(history_df)).join(
            tracks_df, "track_id", "left_semi"
        )
        assert_same_rows(
            *(
                df.select("track_id", *HISTORY_FEATURES)
                for df in (store.read(), rebuilt_df)
            )
        )
        assert set(after.merge_action) == {"inserted", "updated", "unchanged"}
        assert after.feature_updated_at.eq(before.reindex(after.index)).equals(
            after.merge_action == "unchanged"
        )


class TestScoring:
    def test_training_saves_model_and_holdout_metrics(self, trained_dir, capsys):
        metrics = read_json(trained_dir / "evaluation.json")
        manifest = read_json(trained_dir / "manifest.json")
        cli.main(["model-info", manifest["artifact"]])

        assert {
            "qini",
            "auuc_normalized",
            "uplift_at_10pct",
            "uplift_at_20pct",
            "tau_mae",
            "trained_at",
        } < set(metrics)
        assert metrics["train_promotion_rate"] == pytest.approx(
            metrics["test_promotion_rate"], abs=0.02
        )
        assert "_tau" not in manifest["feature_columns"]
        assert {"kind": "x_learner", "version": __version__}.items() < json.loads(
            capsys.readouterr().out
        ).items()

    def test_csv_and_parquet_scores_match_and_sort_by_descending_lift(
        self, spark, tiny_dir, model_path, tmp_path
    ):
        candidates = pq.read_table(f"{tiny_dir}/candidate_tracks.parquet").to_pandas(
            types_mapper=pd.ArrowDtype
        )
        candidates[candidates.genre.fillna("?") != ""].to_parquet(
            tmp_path / "in.parquet", index=False
        )
        candidates[candidates.genre.fillna("?") != ""].to_csv(
            tmp_path / "in.csv", index=False
        )

        for suffix in ("csv", "parquet"):
            cli.main(
                [
                    "score",
                    str(tmp_path / f"in.{suffix}"),
                    str(tmp_path / f"{suffix}.parquet"),
                    model_path,
                ]
            )

        pd.testing.assert_frame_equal(load(tmp_path, "csv"), load(tmp_path, "parquet"))
        assert load(tmp_path, "csv").incremental_lift.is_monotonic_decreasing

    def test_min_uplift_filter_applies_only_when_positive(
        self, spark, tiny_dir, model_path, tmp_path
    ):
        def get_ranked_lifts(min_uplift: float) -> pd.Series:
            input_path = f"{tiny_dir}/campaign_observations.parquet"
            ranked_df = scoring.rank_file(
                spark, input_path, str(tmp_path), model_path, 999, min_uplift
            )
            return ranked_df.toPandas().incremental_lift

        all_lifts = get_ranked_lifts(0)

        assert (
            len(all_lifts) == len(load(tiny_dir, "campaign_observations"))
            and all_lifts.min() < 0
        )
        assert get_ranked_lifts(80).tolist() == all_lifts[all_lifts >= 80].tolist()

    def test_invalid_input_raises_descriptive_errors(
        self, spark, tiny_dir, model_path, tmp_path
    ):
        with pytest.raises(MissingModelError):
            scoring.score_file(
                spark,
                f"{tiny_dir}/candidate_tracks.parquet",
                str(tmp_path),
                str(tmp_path / "none"),
            )
        with pytest.raises(
            MissingColumnsError, match="playlist_inclusion.*danceability"
        ):
            scoring.score_file(
                spark, f"{tiny_dir}/tracks.parquet", str(tmp_path), model_path
            )
        with pytest.raises(ValueError, match="Unknown learner"):
            lift_training.train_scoring_model(
                read_table(spark, tiny_dir, "campaign_observations"), str(tmp_path), "q"
            )


class TestReports:
    def test_chart_data_matches_underlying_analyses(self, spark, sample_dir, tmp_path):
        scores_df = build_score_frame(*read_campaigns_and_scores(spark, sample_dir))
        lift_col = "predicted_lift_score"
        truth_col = "true_ite_streams"
        eval_df = scores_df.where(has_treatment_and_outcome()).dropna(
            subset=[lift_col, truth_col]
        )

        evaluation.write_evaluation(scores_df, str(tmp_path))

        charts = {
            path.stem: spark.read.parquet(str(path))
            for path in (tmp_path / "charts").iterdir()
        }
        full_curve_df = compute_true_lift_curve(eval_df, lift_col).select(
            charts["lift_curve"].columns
        )
        assert_same_rows(
            charts["lift_calibration"], compute_calibration_deciles(eval_df, lift_col)
        )
        assert_same_rows(
            charts["lift_curve"],
            full_curve_df.join(charts["lift_curve"], "k", "left_semi"),
        )
        assert charts["qini_curve"].count() == 5 * charts["lift_curve"].count() == 5000
        for name in ("lift_distribution", "lift_scatter"):
            assert charts[name].toPandas().track_count.sum() == eval_df.count()

    def test_falls_back_to_predicted_lift_without_ground_truth(
        self, spark, odd_dir, tmp_path
    ):
        campaigns_df, *score_tables = read_campaigns_and_scores(spark, odd_dir)
        scores_df = build_score_frame(
            campaigns_df.drop("true_ite_streams", "artist_tier"), *score_tables
        )

        report = evaluation.evaluate(scores_df)
        display_df = reporting.write_dashboard(scores_df, report, str(tmp_path))
        reporting.write_analysis(campaigns_df, scores_df, report, str(tmp_path))

        assert (
            report["uplift"]["ite_mae"],
            report["ranking"]["uplift_model"]["map"],
        ) == (0, 1)
        assert display_df.columns == [
            name for name in reporting.DISPLAY_COLUMNS if name != "artist_tier"
        ]
        analysis = read_json(tmp_path / "analysis.json")
        assert analysis["promotion_rate"] == pytest.approx(
            load(odd_dir, "campaigns").promoted.mean()
        )
        assert [
            track["promotion_rank"] for track in analysis["top_candidates"]
        ] == list(range(1, 11))
        assert analysis["uplift_qini"] == read_json(tmp_path / "headline.json")["auuc"]

    def test_run_with_reused_features_writes_all_outputs(
        self, spark, tiny_dir, tmp_path
    ):
        feature_etl.run_feature_etl(spark, tiny_dir, str(tmp_path / "features"))
        feature_files = set((tmp_path / "features").rglob("*"))
        options = "--reuse-features --learner t_learner --ranker lambdamart --trees 2 --depth 2 --queue-length 30"

        cli.main(["run", tiny_dir, str(tmp_path), *options.split()])

        counts = read_json(tmp_path / "row_counts.json")
        report = read_json(tmp_path / "evaluation/evaluation_report.json")
        lift_manifest = read_json(tmp_path / "uplift/training_manifest.json")
        ranking_manifest = read_json(tmp_path / "ranking/manifest.json")
        scores = load(tmp_path / "ranking", "ranking_scores")
        assert set((tmp_path / "features").rglob("*")) == feature_files
        assert (
            counts["training_view"]
            == counts["ite_predictions"]
            == counts["ranking_scores"]
            == len(scores)
        )
        assert (lift_manifest["primary_learner"], ranking_manifest["primary"]) == (
            "t_learner",
            "lambdamart",
        )
        for kind, path in {
            **lift_manifest["models"],
            **ranking_manifest["models"],
        }.items():
            assert read_json(Path(path) / "model.json")["kind"] == kind
        assert all(
            lift_manifest["held_out"][kind]["tau_mae"] > 0
            for kind in lift_manifest["models"]
        )
        assert len(ranking_manifest["features"]) == 9
        assert ranking_manifest["held_out"]["track_count"] == scores.is_test.sum()
        assert scores.catalog_rank.tolist() == list(range(1, len(scores) + 1))
        assert (
            load(tmp_path, "top_promotion_candidates").track_id.tolist()
            == scores.track_id[:30].tolist()
        )
        assert (
            load(tmp_path / "dashboard", "display_table").track_id.tolist()
            == scores.track_id[:50].tolist()
        )
        assert {"uplift", "baselines", "ranking", "business"} < set(report)
        assert len(report["feature_importance_top5"]) == 5
        assert "squared error" in report["feature_importance_method"]["measure"]
        hits = scores.relevance[scores.is_test].to_numpy()
        discounts = 1 / np.log2(np.arange(2, 12))
        holdout_metrics = report["held_out"]["ranking_model"]
        precisions = hits.cumsum() / np.arange(1, len(hits) + 1)
        assert holdout_metrics["average_precision"] == pytest.approx(
            precisions[hits == 1].mean()
        )
        assert holdout_metrics["ndcg_at_10"] == pytest.approx(
            hits[:10] @ discounts / discounts[: hits.sum()].sum()
        )
        assert (
            read_json(tmp_path / "dashboard/headline.json")["held_out_ndcg@10"]
            == holdout_metrics["ndcg_at_10"]
        )
        assert (
            report["held_out"]["uplift_model"] == lift_manifest["held_out"]["t_learner"]
        )
        assert all(
            len(pd.read_parquet(chart))
            for chart in (tmp_path / "evaluation/charts").iterdir()
        )
