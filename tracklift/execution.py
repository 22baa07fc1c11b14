"""Helpers for running Spark jobs."""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

MAX_CONCURRENT_ACTIONS = 16


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(func, *args)``, which runs Spark actions in a background thread.

    Threads inherit the caller's job group and scheduler pool. Exit waits for all futures and raises if any failed.
    """
    futures = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(func: Callable[..., Any], *args: Any) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use idle cores, and return their results in order."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with in_background(spark) as submit:
        futures = [submit(task) for task in tasks]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def logged(step: str) -> Iterator[None]:
    """Log the start and duration of a step. Works as a context manager or a decorator."""
    log.info("%s: started", step)
    start_time = time.monotonic()
    yield
    log.info("%s: finished in %.1f s", step, time.monotonic() - start_time)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the shuffle partition count, adjusted to target ``min_rows`` to ``max_rows`` rows per partition."""
    return max(
        min(get_shuffle_partitions(spark), row_count // min_rows),
        row_count // max_rows + 1,
    )
