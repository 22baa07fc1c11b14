from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests import made_up
from tests.support import get_data_dir
from tracklift import cli
from tracklift.session import build_session
from tracklift.sources.tables import read_table, create_small_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(schema: str, rows) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        return create_small_dataframe(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def in_background(spark) -> Iterator[Callable[..., Future]]:
    """Run small Spark jobs concurrently, since they spend most of their time waiting rather than computing."""
    pool = ThreadPoolExecutor(4)
    yield pool.submit
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(made_up.make_edge_case_tables(), []),
    )


@pytest.fixture(scope="session")
def trained_dir(spark, tiny_dir, tmp_path_factory) -> Path:
    """Train a small scoring model and return the output directory. The ground-truth treatment effect is synthetic."""
    output_dir = tmp_path_factory.mktemp("trained")
    observations_path = str(output_dir / "observations.parquet")
    read_table(spark, tiny_dir, "campaign_observations").selectExpr(
        "*", "100D AS _tau"
    ).write.parquet(observations_path)
    cli.main(
        ["train", observations_path, str(output_dir), "--trees", "2", "--depth", "2"]
    )
    return output_dir


@pytest.fixture(scope="session")
def model_path(trained_dir) -> str:
    return str(trained_dir / "model")
