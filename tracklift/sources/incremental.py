"""Incremental Parquet tables with idempotent writes keyed by batch ID.

Plain Parquet has neither transactions nor ``MERGE``, so each batch is written to its own folder and becomes visible
only once its commit marker exists under ``_committed``. Readers never see a partial batch; on retry, an interrupted
batch is rewritten and a committed batch is skipped. Concurrent writers are not supported.
"""

import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tracklift.execution import cached
from tracklift.functions.numeric import coalesce_zero
from tracklift.sources import files
from tracklift.sources.tables import (
    restore_empty_strings,
    create_small_dataframe,
    write_table,
)

# An upsert that affects more partitions than this skips partition pruning and scans the whole table.
MAX_NAMED_PARTITIONS = 1000

# Batches of up to this many rows broadcast their keys to filter the stored data. Larger batches use a shuffle join.
MAX_BROADCAST_KEYS = 2_000_000

# Compact once pending changes reach this fraction of the bytes to be rewritten, or this number of batches.
COMPACTION_SHARE = 0.25
MAX_PENDING_CHANGES = 1000

# Markers are grouped into blocks of this many batch IDs, so a long-running stream need not list its full history.
BLOCK_BATCHES = 1000

RowFilter = Callable[[DataFrame], DataFrame]


class AppendOnlyTable:
    """An append-only Parquet table. The ``partition_by`` column must not contain nulls."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_columns = [partition_by] if partition_by else []

    def batches(self) -> Iterator[int]:
        """Yield the committed batch IDs, latest first. Marker blocks are listed lazily."""
        for block in _list_numbered_entries(self.spark, f"{self.path}/_committed"):
            yield from _list_numbered_entries(
                self.spark, f"{self.path}/_committed/{block}"
            )

    def last_batch(self, default: int | None = None) -> int | None:
        return next(self.batches(), default)

    def has_batch(self, batch: int) -> bool:
        return files.exists(self.spark, self._marker(batch))

    def append(self, rows: DataFrame, batch: int) -> None:
        if batch < 0:
            raise ValueError(f"Batches are numbered from 0, not {batch}")
        if self.has_batch(batch):
            return
        rows.to(self.schema).write.parquet(
            f"{self.path}/batch={batch}", "overwrite", self._partition_columns
        )
        files.write_text(self.spark, self._marker(batch), "")

    def folders(self, batch: int) -> dict[str, str]:
        """Map each partition of ``batch`` to its relative path. An unpartitioned table has one entry, keyed ``""``."""
        if not self._partition_columns:
            return {"": f"batch={batch}"}
        names = files.list_names(self.spark, f"{self.path}/batch={batch}")
        return {name: f"batch={batch}/{name}" for name in names if "=" in name}

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read ``folders``, including each row's batch ID in the ``batch`` column."""
        schema = f"{self.schema.toDDL()}, batch BIGINT"
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return restore_empty_strings(df, self._partition_columns).select(
            *self.schema.names, "batch"
        )

    def read_batches(self, batches: Iterable[int]) -> DataFrame:
        return self.read_folders(f"batch={batch}" for batch in batches)

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop("batch")

    def _marker(self, batch: int) -> str:
        return f"{self.path}/_committed/{batch // BLOCK_BATCHES}/{batch}"


class DeduplicationLog:
    """Deduplicates rows across batches by logging the integer ``identifier`` of every row seen.

    Unlike watermark-based deduplication, this detects duplicates no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str, identifier: str):
        self.spark = spark
        self.path = path
        self.identifier = identifier
        self._ranges = f"{path}/_id_ranges"

    @contextmanager
    def unseen(self, rows: DataFrame, batch: int) -> Iterator[DataFrame]:
        """Yield the distinct rows not seen before ``batch``, cached within the ``with`` block, and log their IDs.

        Duplicates must be identical in all columns. Those within the batch are combined map-side before the shuffle.
        """
        new_df = rows.distinct()
        if (
            seen_ids := self._seen_among(rows.select(self.identifier), batch)
        ) is not None:
            new_df = new_df.join(seen_ids, self.identifier, "left_anti")
        with cached(new_df):
            ids = write_table(
                new_df.select(self.identifier), f"{self.path}/batch={batch}"
            )
            low, high = ids.agg(F.min(self.identifier), F.max(self.identifier)).first()
            if low is not None:
                # Encode the ID range in the file name so that a single listing returns all ranges in a block.
                files.write_text(
                    self.spark,
                    f"{self._ranges}/{batch // BLOCK_BATCHES}/{batch}_{low}_{high}",
                    "",
                )
            yield new_df

    def _seen_among(self, ids: DataFrame, batch: int) -> DataFrame | None:
        """Return the IDs logged by earlier batches that may match ``ids``, or None if no batch can contain a match.

        Only batches and row groups with an overlapping ID range are read. For a small batch, ``ids`` is broadcast
        to avoid shuffling the log, however wide the range is.
        """
        if not files.exists(self.spark, self._ranges):
            return None
        count, low, high = ids.agg(
            F.count(self.identifier), F.min(self.identifier), F.max(self.identifier)
        ).first()
        if not count or not (batches := self._overlapping(low, high, before=batch)):
            return None
        log_df = self.spark.read.schema(ids.schema).parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batches)
        )
        ids_in_range = log_df.filter(col(self.identifier).between(low, high))
        if count > MAX_BROADCAST_KEYS:
            return ids_in_range
        return broadcast(
            ids_in_range.join(broadcast(ids), self.identifier, "left_semi")
        )

    def _overlapping(self, low: int, high: int, before: int) -> set[int]:
        """Return the earlier batches whose ID range overlaps ``[low, high]``, pruning completed blocks first."""

        def find_overlaps(folder: str) -> set[int]:
            return {
                entry_id
                for entry_id, min_id, max_id in self._noted(folder)
                if min_id <= high and max_id >= low
            }

        current_block = before // BLOCK_BATCHES
        self._note_finished_blocks(current_block)
        return {
            batch
            for block in {*find_overlaps("blocks"), current_block}
            for batch in find_overlaps(str(block))
            if batch < before
        }

    def _note_finished_blocks(self, current_block: int) -> None:
        indexed_blocks = {block for block, _, _ in self._noted("blocks")}
        for block in _list_numbered_entries(self.spark, self._ranges):
            if (
                block < current_block
                and block not in indexed_blocks
                and (ranges := self._noted(str(block)))
            ):
                _, min_ids, max_ids = zip(*ranges)
                files.write_text(
                    self.spark,
                    f"{self._ranges}/blocks/{block}_{min(min_ids)}_{max(max_ids)}",
                    "",
                )

    def _noted(self, folder: str) -> list[tuple[int, ...]]:
        """Return ``(entry_id, min_id, max_id)`` for each batch or block indexed in ``folder``."""
        return [
            tuple(map(int, name.split("_")))
            for name in files.list_names(self.spark, f"{self._ranges}/{folder}")
        ]


class UpsertTable:
    """A merge-on-read table with one current row per key. Upserts write only changed rows; key matching is null-safe.

    ``partition_by`` names a non-null key column, such as the month, used for partition pruning during upserts.
    Every ``compact_after`` upserts, the affected partitions are compacted into a new snapshot if enough data has
    changed, which keeps reads fast. Superseded folders are no longer read, and are left to the owner's retention
    policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_by: str | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.key = list(key)
        self.partition_by = partition_by
        self.compact_after = compact_after
        self._snapshots = AppendOnlyTable(
            spark, f"{path}/snapshots", schema, partition_by
        )
        self._changes = AppendOnlyTable(
            spark, f"{path}/changes", self._snapshots.schema, partition_by
        )

    def last_batch(self) -> int | None:
        # Every snapshot except the first shares its batch ID with the last change it includes.
        return self._changes.last_batch(default=self._snapshots.last_batch())

    def has_batch(self, batch: int) -> bool:
        return self._changes.has_batch(batch) or self._snapshots.has_batch(batch)

    def read(self) -> DataFrame:
        return self._merged(self._snapshot_folders().values())

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Insert or replace ``rows``, which must have unique keys. Batch IDs must be increasing."""
        if self.has_batch(batch):
            return
        latest_batch = self.last_batch()
        if latest_batch is None:
            self._write_snapshot(rows, batch, untouched={})
            return
        if batch < latest_batch:
            raise ValueError(
                f"Batch {batch} cannot be applied after batch {latest_batch}"
            )
        self._changes.append(rows, batch)
        if len(self._pending_changes()) % self.compact_after == 0:
            self._compact(batch)

    def accumulate(self, increments: DataFrame, batch: int) -> None:
        """Add ``increments`` to the stored counters for each key."""
        if self.last_batch() is None:
            self.upsert(increments, batch)
            return
        with cached(increments):
            self.upsert(self.added_to_stored(increments), batch)

    def beside_stored(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` to the table, returning keys, ``incoming`` and ``stored`` structs, and ``merge_action``.

        ``rows`` is evaluated several times, so it should be cached or materialized.
        """

        def nest_values(df: DataFrame, name: str) -> DataFrame:
            return df.select(*self.key, struct(*df.drop(*self.key).columns).alias(name))

        stored_df = self._merged(
            self._snapshot_folders().values(), self._with_keys_of(rows)
        )
        return (
            nest_values(rows, "incoming")
            .alias("new")
            .join(
                nest_values(stored_df, "stored").alias("old"), self._same_key(), "left"
            )
            .select("new.*", "stored")
            .withColumn(
                "merge_action", when(isnull("stored"), "inserted").otherwise("updated")
            )
        )

    def added_to_stored(self, increments: DataFrame) -> DataFrame:
        """Return ``increments`` with the stored value added to each non-key column, plus a ``merge_action``."""
        incoming = col("incoming")
        stored = col("stored")
        sums = [
            (incoming[name] + coalesce_zero(stored[name])).alias(name)
            for name in increments.drop(*self.key).columns
        ]
        return self.beside_stored(increments).select(*self.key, *sums, "merge_action")

    def _merged(
        self, snapshot_folders: Iterable[str], row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        current_df = row_filter(self._snapshots.read_folders(snapshot_folders))
        if pending_batches := self._pending_changes():
            changes_df = row_filter(self._changes.read_batches(pending_batches))
            unchanged_df = current_df.alias("old").join(
                changes_df.alias("new"), self._same_key(), "left_anti"
            )
            if len(pending_batches) > 1:
                recency_rank = row_number().over(
                    Window.partitionBy(*self.key).orderBy(desc("batch"))
                )
                changes_df = (
                    changes_df.withColumn("_recency", recency_rank)
                    .filter("_recency = 1")
                    .drop("_recency")
                )
            current_df = unchanged_df.unionByName(changes_df)
        return current_df.drop("batch")

    def _compact(self, batch: int) -> None:
        pending_batches = self._pending_changes()
        folders = self._snapshot_folders()
        changed_partitions = {
            partition
            for batch_id in pending_batches
            for partition in self._changes.folders(batch_id)
        }
        stale_folders = [
            folders.pop(partition) for partition in changed_partitions & folders.keys()
        ]
        changed_bytes = sum(
            files.size(self.spark, f"{self._changes.path}/batch={batch_id}")
            for batch_id in pending_batches
        )
        rewrite_bytes = sum(
            files.size(self.spark, f"{self._snapshots.path}/{folder}")
            for folder in stale_folders
        )
        if (
            changed_bytes >= COMPACTION_SHARE * rewrite_bytes
            or len(pending_batches) >= MAX_PENDING_CHANGES
        ):
            self._write_snapshot(self._merged(stale_folders), batch, untouched=folders)

    def _write_snapshot(
        self, rows: DataFrame, batch: int, untouched: dict[str, str]
    ) -> None:
        files.write_json(
            self.spark, f"{self._snapshots.path}/_untouched/{batch}.json", untouched
        )
        self._snapshots.append(rows, batch)

    def _snapshot_folders(self) -> dict[str, str]:
        """Map each partition to its folder in the latest snapshot, or in an earlier snapshot that it references."""
        if (batch := self._snapshots.last_batch()) is None:
            return {}
        untouched = files.read_json(
            self.spark, f"{self._snapshots.path}/_untouched/{batch}.json"
        )
        return untouched | self._snapshots.folders(batch)

    def _pending_changes(self) -> list[int]:
        snapshot_batch = self._snapshots.last_batch(default=-1)
        return list(
            takewhile(lambda batch: batch > snapshot_batch, self._changes.batches())
        )

    def _with_keys_of(self, rows: DataFrame) -> RowFilter:
        """Build a pre-shuffle filter on the partitions of ``rows`` and, if small enough to broadcast, its keys."""
        partition = col(self.partition_by) if self.partition_by else lit("")
        rows_per_partition = dict(
            rows.groupBy(partition).count().take(MAX_NAMED_PARTITIONS + 1)
        )
        if len(rows_per_partition) > MAX_NAMED_PARTITIONS:
            partition_filter, row_count = lit(True), rows.count()
        else:
            partition_filter, row_count = partition.isin(list(rows_per_partition)), sum(
                rows_per_partition.values()
            )
        if row_count > MAX_BROADCAST_KEYS:
            return lambda df: df.filter(partition_filter)
        keys_df = broadcast(rows.select(self.key)).alias("new")
        return (
            lambda df: df.filter(partition_filter)
            .alias("old")
            .join(keys_df, self._same_key(), "left_semi")
        )

    def _same_key(self) -> Column:
        return reduce(
            operator.and_,
            (col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in self.key),
        )


def _list_numbered_entries(spark: SparkSession, folder: str) -> list[int]:
    """Return the numeric entry names in ``folder`` as integers, in descending order."""
    return sorted(
        (int(name) for name in files.list_names(spark, folder) if name.isdigit()),
        reverse=True,
    )
