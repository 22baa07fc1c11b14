import logging

import pytest

from tracklift.execution import (
    in_background,
    logged,
    choose_partition_count,
    run_concurrently,
)


def test_unawaited_background_task_propagates_exception(spark):
    with pytest.raises(ZeroDivisionError), in_background(spark) as submit:
        submit(divmod, 1, 0)


def test_concurrent_tasks_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "nightly")
    try:
        results = run_concurrently(
            spark, lambda: sc.getLocalProperty(pool_key), lambda: "second"
        )
    finally:
        sc.setLocalProperty(pool_key, None)

    assert results == ["nightly", "second"]


@pytest.mark.parametrize(
    ("rows", "partitions"), [(0, 1), (35, 3), (500, 8), (2050, 21)]
)
def test_partition_count_uses_session_default_within_row_limits(
    spark, rows, partitions
):
    assert choose_partition_count(spark, rows, min_rows=10, max_rows=100) == partitions


def test_logged_step_logs_start_and_finish(caplog):
    with caplog.at_level(logging.INFO, "tracklift"):
        assert logged("Adding")(sum)([1, 2]) == 3

    assert [message.split(" in ")[0] for message in caplog.messages] == [
        "Adding: started",
        "Adding: finished",
    ]
