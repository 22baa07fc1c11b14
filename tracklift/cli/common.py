"""Shared helpers for CLI commands."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracklift.sources.schemas import INPUT_TABLES
from tracklift.sources.tables import (
    read_by_suffix,
    require_safe_to_overwrite,
    write_table,
)


class Commands:
    """Registry of CLI subcommands. Each takes its name from its job function and its help text from the docstring."""

    def __init__(self, parser: ArgumentParser):
        self._jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        self, job: Callable[[SparkSession, Namespace], None], *positional_args: str
    ) -> ArgumentParser:
        command = self._jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in positional_args:
            command.add_argument(name)
        return command


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet or CSV input using the schema of the input table ``table_name``."""
    return read_by_suffix(spark, path, INPUT_TABLES[table_name])


def add_output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the result as Parquet instead of showing its first rows"
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        input_dirs = {path.rpartition("/")[0] for path in df.inputFiles()}
        require_safe_to_overwrite(df.sparkSession, args.output, sorted(input_dirs))
        write_table(df, args.output)
    else:
        df.show(truncate=False)


def show(document: dict) -> None:
    print(json.dumps(document, indent=2))
