"""Partitioning, encoding and caching of data for iterative model training."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tracklift.execution import cached
from tracklift.models.encoding import FEATURES_COLUMN, VectorEncoder
from tracklift.sources.scratch import enable_checkpoints

# Below the minimum, task startup overhead dominates; above the maximum, cached blocks become too large.
MIN_PARTITION_ROWS = 8_000
MAX_PARTITION_ROWS = 1_000_000

# Add minimum-size partitions up to this count, then let them grow to the maximum size. Training takes hundreds of
# passes, and in each pass every partition costs a task and a few kB of task results, regardless of its row count.
DEFAULT_PARTITIONS = 32


def repartition_and_sort(
    rows: DataFrame, row_count: int, sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Repartition ``rows`` by ``track_id`` and sort within partitions by ``sort_cols``, then ``track_id``.

    Trees sample rows by position to choose candidate split thresholds, so a deterministic layout makes the model
    independent of input order and partitioning. The partition count depends only on the row count, so the same
    data produces the same model on any machine or cluster.
    """
    num_partitions = max(
        min(row_count // MIN_PARTITION_ROWS, DEFAULT_PARTITIONS),
        row_count // MAX_PARTITION_ROWS + 1,
    )
    return rows.repartition(num_partitions, "track_id").sortWithinPartitions(
        *sort_cols, "track_id"
    )


@contextmanager
def encoded_for_training(
    rows: DataFrame,
    row_count: int,
    encoder: VectorEncoder,
    keep: Sequence[str],
    filtered_by: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield the ``keep`` columns and encoded feature vector of ``rows``, cached until the context exits.

    Partitions are sorted by ``filtered_by`` so that filters on those columns can skip non-matching cached batches.
    """
    enable_checkpoints(rows.sparkSession)
    with cached(
        encoder.transform(repartition_and_sort(rows, row_count, filtered_by)).select(
            *keep, FEATURES_COLUMN
        )
    ) as encoded_df:
        encoded_df.count()
        yield encoded_df
