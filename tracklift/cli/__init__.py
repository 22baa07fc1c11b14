"""CLI entry point: ``python -m tracklift <job> ...``. Options can be stored in a file and passed as ``@file``."""

import argparse
import logging
from collections.abc import Sequence

from tracklift.cli import data, models, reports, streams
from tracklift.cli.common import Commands
from tracklift.session import build_session
from tracklift.sources.tables import MissingColumnsError


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracklift").setLevel(args.log_level)
    try:
        args.job(build_session(args.master), args)
    except (FileNotFoundError, FileExistsError, MissingColumnsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tracklift", fromfile_prefix_chars="@")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--log-level", choices=("INFO", "WARNING", "ERROR"), default="INFO"
    )
    commands = Commands(parser)
    for group in (models, data, reports, streams):
        group.register(commands)
    return parser
