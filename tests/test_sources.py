import re
from pathlib import Path

import pandas as pd
import pytest

from tests.support import NAN, assert_same_rows, load, get_physical_plan
from tracklift.operators.features import build_feature_tables, training_view
from tracklift.sources import files, incremental, scratch
from tracklift.sources.feature_store import FeatureStore, MissingTableError
from tracklift.sources.incremental import AppendOnlyTable, DeduplicationLog, UpsertTable
from tracklift.sources.schemas import BIGINT, DOUBLE, RAW_TABLES, TEXT, build_schema
from tracklift.sources.tables import (
    MissingColumnsError,
    read_by_suffix,
    read_tables,
    require_safe_to_overwrite,
    write_table,
)


def collect_unseen_ids(log: DeduplicationLog, df, batch_id: int) -> list[int]:
    with log.unseen(df, batch_id) as unseen_df:
        return sorted(row.id for row in unseen_df.collect())


def get_max_exchange_rows(df) -> int:
    """Return the largest row count of any shuffle or broadcast stage in an executed query."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return max(
        map(
            float,
            re.findall(r"(?:Shuffle|Broadcast)QueryStage .*rowCount=([\d.E+]+)", plan),
        )
    )


class TestReading:
    SCHEMA = build_schema(track_id=TEXT, t=BIGINT, share=DOUBLE)

    def test_parquet_columns_are_matched_by_name_and_nan_becomes_null(
        self, spark, tmp_path
    ):
        pd.DataFrame(
            {"share": [NAN], "extra": [1], "T": [1], "track_id": ["a"]}
        ).to_parquet(tmp_path / "in.parquet")

        df = read_by_suffix(spark, str(tmp_path / "in.parquet"), self.SCHEMA)

        assert (df.schema, df.collect()) == (self.SCHEMA, [("a", 1, None)])

    def test_integers_stored_as_doubles_by_pandas_are_cast_to_bigint(
        self, spark, tmp_path
    ):
        pd.DataFrame(
            {"track_id": ["a", "b"], "t": [1, None], "share": [1, 0]}
        ).to_parquet(tmp_path / "in.parquet")

        df = read_by_suffix(spark, str(tmp_path / "in.parquet"), self.SCHEMA)

        assert (df.schema, df.collect()) == (
            self.SCHEMA,
            [("a", 1, 1.0), ("b", None, 0.0)],
        )

    def test_rejects_csv_files_with_mismatched_headers(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("track_id,t,share\na,1,0\n")
        (tmp_path / "b.csv").write_text("track_id,share,t\nb,0,1\n")

        with pytest.raises(Exception, match="header does not conform"):
            read_by_suffix(spark, str(tmp_path), self.SCHEMA).collect()

    def test_unknown_suffix_is_read_as_csv(self, spark, tmp_path):
        # Synthetic records, one of them deliberately malformed.
        (tmp_path / "in.txt").write_text('share,track_id,t\n0.5,"a, ""b""",1\n12k,c,\n')

        df = read_by_suffix(spark, str(tmp_path / "in.txt"), self.SCHEMA)

        assert (df.schema, df.collect()) == (
            self.SCHEMA,
            [('a, "b"', 1, 0.5), ("c", None, None)],
        )

    def test_error_lists_missing_columns_from_all_tables(
        self, spark, tiny_dir, tmp_path
    ):
        for name, dropped_columns in {
            "tracks": ["genre", "listener_demo_primary"],
            "campaigns": ["t", "saves"],
        }.items():
            load(tiny_dir, name).drop(columns=dropped_columns).to_parquet(
                tmp_path / f"{name}.parquet"
            )

        with pytest.raises(MissingColumnsError) as exc_info:
            read_tables(spark, str(tmp_path), "tracks", "campaigns")

        assert exc_info.value.columns == [
            "campaigns.saves",
            "campaigns.t",
            "tracks.genre",
        ]

    def test_write_json_overwrites_and_round_trips(self, spark, tmp_path):
        path = str(tmp_path / "deep" / "report.json")
        files.write_json(spark, path, {"earlier": list(range(99))})
        files.write_json(spark, path, {"民謡": [0.1, None]})

        assert files.read_json(spark, path) == {"民謡": [0.1, None]}


class TestWriting:
    def test_does_not_overwrite_directory_with_unrelated_files(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("precious")

        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(1), str(tmp_path))
        assert (tmp_path / "notes.txt").read_text() == "precious"

    def test_rejects_output_path_containing_an_input(self, spark, tmp_path):
        require_safe_to_overwrite(
            spark, str(tmp_path / "scores"), [str(tmp_path / "scores.csv")]
        )

        with pytest.raises(FileExistsError, match="holds an input"):
            require_safe_to_overwrite(
                spark, str(tmp_path / "scores"), [f"file:{tmp_path}/scores/"]
            )


class TestScratch:
    def test_materialize_writes_to_configured_checkpoint_dir(self, spark, tmp_path):
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set(scratch.CHECKPOINT_DIR_KEY, str(tmp_path))

        materialized_df = scratch.materialize(session.range(3))

        assert materialized_df.count() == 3
        assert all(str(tmp_path) in path for path in materialized_df.inputFiles())

    def test_existing_directory_is_not_marked_for_deletion(self, spark, tmp_path):
        with pytest.raises(FileExistsError):
            files.make_temporary_folder(spark, str(tmp_path))


class TestIncrementalTables:
    SCHEMA = "name STRING, amount BIGINT"

    def test_ignores_uncommitted_and_replayed_batches(self, spark, table, tmp_path):
        log = AppendOnlyTable(spark, str(tmp_path), self.SCHEMA)
        table(self.SCHEMA, [("left by a crash", 0)]).write.parquet(
            str(tmp_path / "batch=0")
        )
        assert log.read().collect() == []

        log.append(table(self.SCHEMA, [("a", 1)]), 0)
        log.append(table(self.SCHEMA, [("replayed", 1)]), 0)

        assert log.read().collect() == [("a", 1)]

    @pytest.mark.parametrize("broadcast_keys", [0, 100])
    def test_deduplicates_within_and_across_batches(
        self, spark, table, tmp_path, monkeypatch, broadcast_keys
    ):
        monkeypatch.setattr(incremental, "MAX_BROADCAST_KEYS", broadcast_keys)
        log = DeduplicationLog(spark, str(tmp_path), "id")
        batches = [[1, 1, 9], [], [9, -5], [20], [-5, 20, 7]]

        unseen_ids = [
            collect_unseen_ids(log, table("id BIGINT", zip(ids)), batch_id)
            for batch_id, ids in enumerate(batches)
        ]

        assert unseen_ids == [[1, 9], [], [-5], [20], [7]]
        assert spark.read.parquet(str(tmp_path)).count() == 5

    def test_small_batch_does_not_shuffle_large_log_or_table(self, spark, tmp_path):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        log = DeduplicationLog(session, str(tmp_path / "log"), "id")
        totals = UpsertTable(
            session, str(tmp_path / "totals"), "id BIGINT, amount BIGINT", ["id"]
        )
        select_exprs = "xxhash64(id) AS id", "1L AS amount"
        large_df = session.range(9999).selectExpr(*select_exprs)
        small_df = session.range(-1, 2).selectExpr(*select_exprs)
        collect_unseen_ids(log, large_df, 0)
        totals.upsert(large_df, 0)
        totals.upsert(large_df, 1)

        updated_df = totals.added_to_stored(small_df)

        assert (
            sorted(row.amount for row in updated_df.collect()) == [1, 2, 2]
            and get_max_exchange_rows(updated_df) <= 3
        )
        with log.unseen(small_df, 1) as unseen_df:
            assert (
                len(unseen_df.collect()) == 1 and get_max_exchange_rows(unseen_df) <= 3
            )

    def test_large_table_is_compacted_only_after_substantial_changes(
        self, spark, tmp_path
    ):
        upsert_table = UpsertTable(
            spark, str(tmp_path), self.SCHEMA, ["name"], compact_after=1
        )

        for batch_id, size in enumerate([20_000, 1, 1, 10_000]):
            upsert_table.upsert(
                spark.range(size).selectExpr(
                    "md5(string(id)) AS name", f"{batch_id}L AS amount"
                ),
                batch_id,
            )

        assert sorted(path.name for path in tmp_path.glob("snapshots/batch=*")) == [
            "batch=0",
            "batch=3",
        ]
        assert dict(upsert_table.read().groupBy("amount").count().collect()) == {
            0: 10_000,
            3: 10_000,
        }

    def test_lookups_prune_out_of_range_batches_and_unaffected_partitions(
        self, spark, table, tmp_path
    ):
        log = DeduplicationLog(spark, str(tmp_path / "log"), "id")
        totals = UpsertTable(
            spark, str(tmp_path / "totals"), self.SCHEMA, ["name"], partition_by="name"
        )
        for batch_id in range(2):
            collect_unseen_ids(log, table("id BIGINT", [(batch_id,)]), batch_id)
        totals.upsert(table(self.SCHEMA, [("june", 1), ("july", 2)]), 0)
        # Corrupt these files so that any attempt to read them fails.
        for part_file in [
            *tmp_path.glob("log/batch=1/*.parquet"),
            *tmp_path.glob("totals/*/*/name=june/*.parquet"),
        ]:
            part_file.write_text("not Parquet")

        assert collect_unseen_ids(log, table("id BIGINT", [(50,)]), 2) == [50]
        assert totals.added_to_stored(table(self.SCHEMA, [("july", 5)])).collect() == [
            ("july", 7, "updated")
        ]

    def test_upserts_match_dict_updates_across_compactions(
        self, spark, table, tmp_path
    ):
        upsert_table = UpsertTable(
            spark, str(tmp_path), self.SCHEMA, ["name"], compact_after=3
        )
        expected = {}

        for batch_id, names in enumerate(
            [["a", None], ["a", "b"], [None, "b"], ["c"], ["a", None]]
        ):
            changes = dict.fromkeys(names, batch_id)
            upsert_table.upsert(table(self.SCHEMA, changes.items()), batch_id)
            expected.update(changes)
            assert_same_rows(upsert_table.read(), table(self.SCHEMA, expected.items()))

        assert {
            Path(path).parent.name for path in upsert_table.read().inputFiles()
        } == {"batch=3", "batch=4"}

    def test_compaction_rewrites_only_changed_partitions(self, spark, table, tmp_path):
        totals = UpsertTable(
            spark,
            str(tmp_path),
            self.SCHEMA,
            ["name"],
            partition_by="name",
            compact_after=2,
        )

        for batch_id, names in enumerate(
            [["may", "june", "july", ""], ["june"], ["july"], ["july"], ["a/b"]]
        ):
            totals.accumulate(
                table(self.SCHEMA, [(name, 1) for name in names]), batch_id
            )

        assert dict(totals.read().collect()) == {
            "": 1,
            "may": 1,
            "june": 2,
            "july": 3,
            "a/b": 1,
        }
        batch_dirs = sorted(
            Path(path).parents[1].name for path in totals.read().inputFiles()
        )
        assert batch_dirs == ["batch=0", "batch=0", "batch=2", "batch=4", "batch=4"]

    def test_deduplicates_against_completed_blocks_without_listing_their_markers(
        self, spark, table, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(incremental, "BLOCK_BATCHES", 2)
        log = DeduplicationLog(spark, str(tmp_path / "log"), "id")
        totals = UpsertTable(
            spark, str(tmp_path / "totals"), self.SCHEMA, ["name"], compact_after=2
        )
        listed_dirs = []
        original_list_names = files.list_names
        monkeypatch.setattr(
            files,
            "list_names",
            lambda *args: listed_dirs.append(args[1]) or original_list_names(*args),
        )

        for batch_id in range(6):
            listed_dirs.clear()
            assert collect_unseen_ids(
                log, table("id BIGINT", [(batch_id - 1,)]), batch_id
            ) == [batch_id - 1]
            totals.accumulate(table(self.SCHEMA, [("a", 1)]), batch_id)

        assert {Path(directory).name for directory in listed_dirs} & {
            "0",
            "1",
            "2",
        } == {"2"}
        assert totals.last_batch() == 5 and totals.read().collect() == [("a", 6)]
        assert collect_unseen_ids(log, table("id BIGINT", zip([-1, 2, 4, 9])), 6) == [9]

    def test_rejects_out_of_order_batches(self, spark, table, tmp_path):
        upsert_table = UpsertTable(spark, str(tmp_path), self.SCHEMA, ["name"])
        upsert_table.upsert(table(self.SCHEMA, [("a", 1)]), 5)

        with pytest.raises(ValueError, match="after batch 5"):
            upsert_table.upsert(table(self.SCHEMA, [("a", 2)]), 4)


class TestFeatureStore:
    @pytest.fixture
    def tables(self, spark, tiny_dir):
        return build_feature_tables(*read_tables(spark, tiny_dir, *RAW_TABLES))

    def test_reload_overwrites_tables_and_joins_avoid_shuffle(
        self, spark, tables, tmp_path
    ):
        store = FeatureStore(spark, str(tmp_path))
        store.create(buckets=3)
        store.load(tables)
        first_updated_at = store.table("track_features").first().feature_updated_at
        store.load(tables)

        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        reopened = FeatureStore(session, str(tmp_path), dataset="reopened")

        assert_same_rows(
            reopened.table("track_features").drop("feature_updated_at"),
            tables["track_features"],
        )
        assert (
            reopened.table("track_features").first().feature_updated_at
            > first_updated_at
        )
        assert "Exchange" not in get_physical_plan(training_view(reopened.tables()))
        promoted_df = reopened.sql(
            "SELECT * FROM promotion_features WHERE t = :arm", arm=1
        )
        assert (
            promoted_df.count() == tables["promotion_features"].where("t = 1").count()
        )

    def test_small_initial_load_writes_one_file_per_table(
        self, spark, tables, tmp_path
    ):
        store = FeatureStore(spark, str(tmp_path))

        store.load(tables)

        assert [len(df.inputFiles()) for df in store.tables().values()] == [1, 1, 1]

    def test_load_rejects_null_keys_before_writing(self, spark, tables, tmp_path):
        store = FeatureStore(spark, str(tmp_path))
        null_key_df = tables["promotion_features"].replace(
            tables["promotion_features"].first().track_id, None
        )

        with pytest.raises(ValueError, match="null track_id"):
            store.load({**tables, "promotion_features": null_key_df})
        with pytest.raises(
            MissingTableError, match="track_features has not been loaded"
        ):
            store.tables()

    def test_unknown_table_error_includes_table_name(self, spark, tmp_path):
        with pytest.raises(MissingTableError, match="artist_features"):
            FeatureStore(spark, str(tmp_path)).table("artist_features")
