"""CLI for corpus processing jobs: ``python -m tracklift.llm <job> ...``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tracklift.cli.common import Commands, add_output_option, write_or_show
from tracklift.llm import queries
from tracklift.llm.blocks import expand_struct
from tracklift.llm.corpus import read_corpus_table, read_documents
from tracklift.llm.fingerprints import compare_versions
from tracklift.llm.language_id import fit_language_model
from tracklift.llm.quality import fit_quality_model
from tracklift.llm.saved_models import load_model, require_new_path, save_model
from tracklift.llm.secret_scan import BlobLedger
from tracklift.llm.toxicity import fit_toxicity_model
from tracklift.session import build_session
from tracklift.sources.tables import require_safe_to_overwrite

ANALYSES = {
    query.__name__: query
    for query in (
        queries.language_predictions,
        queries.simhash_groups,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.target_likeness_scores,
        queries.secret_findings,
        queries.url_verdicts,
        queries.dropout_tokens,
    )
}

# Classifiers trained on the labels table. The language classifier takes its labels from the documents table.
SUPERVISED_FIT_FUNCTIONS = {
    "toxicity": fit_toxicity_model,
    "quality": fit_quality_model,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tracklift.llm", fromfile_prefix_chars="@")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = Commands(parser)

    analyze_parser = commands.add(analyze)
    analyze_parser.add_argument(
        "analysis", choices=ANALYSES, metavar="analysis", help="one of %(choices)s"
    )
    analyze_parser.add_argument("data_dir")
    scan_parser = commands.add(scan_secrets, "versions_path", "ledger_dir")
    scan_parser.add_argument(
        "--address",
        nargs="+",
        default=["doc_id"],
        metavar="COLUMN",
        help="where each text lies",
    )
    diff_parser = commands.add(
        changed_paragraphs, "versions_path", "old_column", "new_column"
    )
    fit_parser = commands.add(fit)
    fit_parser.add_argument(
        "classifier", choices=["language", *SUPERVISED_FIT_FUNCTIONS]
    )
    fit_parser.add_argument("data_dir")
    fit_parser.add_argument("model_path")
    predict_parser = commands.add(predict, "documents_path", "model_path")
    for command in (analyze_parser, scan_parser, diff_parser, predict_parser):
        add_output_option(command)

    args = parser.parse_args(argv)
    args.job(build_session(args.master), args)


def analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one operator with its production settings on a directory of corpus tables."""
    write_or_show(ANALYSES[args.analysis](spark, args.data_dir), args)


def fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a classifier on a directory of corpus tables and save it as a new JSON file."""
    require_new_path(spark, args.model_path)
    documents_df = read_documents(spark, args.data_dir)
    if fit_supervised := SUPERVISED_FIT_FUNCTIONS.get(args.classifier):
        model = fit_supervised(
            documents_df, read_corpus_table(spark, args.data_dir, "labels")
        )
    else:
        model = fit_language_model(documents_df)
    save_model(spark, model, args.model_path)


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a saved classifier's predictions to every row of a Parquet table with a text column."""
    write_or_show(
        load_model(spark, args.model_path).predict(
            spark.read.parquet(args.documents_path)
        ),
        args,
    )


def scan_secrets(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the rows of a Parquet table that contain secrets, scanning only texts not already in the ledger."""
    if args.output:
        require_safe_to_overwrite(
            spark, args.output, [args.versions_path, args.ledger_dir]
        )
    findings_df = BlobLedger(spark, args.ledger_dir).scan(
        spark.read.parquet(args.versions_path), args.address
    )
    write_or_show(findings_df.filter("size(spans) > 0"), args)


def changed_paragraphs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace two text columns of a Parquet table with their fingerprints and a paragraph-level diff."""
    text_cols = args.old_column, args.new_column
    write_or_show(
        expand_struct(
            spark.read.parquet(args.versions_path), compare_versions(*text_cols)
        ).drop(*text_cols),
        args,
    )


if __name__ == "__main__":
    main()
