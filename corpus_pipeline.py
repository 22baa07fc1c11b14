"""Pipeline that converts raw documents to training token IDs using the ``tracklift.llm`` operators.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. All stages except the
last return the ``documents`` columns. Run with ``spark-submit corpus_pipeline.py <tables> <output>``.

Every stage accepts empty input, processes texts without truncation, and passes through extra columns and nulls in
other columns; the last stage keeps only the columns it selects. The first stage drops null and empty texts. Later
stages would treat them as a single duplicate group, as clean, and as having no tokens. The second stage also
deduplicates identical rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tracklift.execution import logged
from tracklift.llm.corpus import read_corpus_table, read_documents
from tracklift.llm.decontamination import drop_contaminated
from tracklift.llm.language_id import fit_language_model
from tracklift.llm.secret_scan import BlobLedger, redact
from tracklift.llm.simhash import drop_near_duplicates
from tracklift.llm.tokenization import encode, load_piece_model
from tracklift.session import build_session
from tracklift.sources.scratch import new_run_folder
from tracklift.sources.tables import get_table_path, write_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match any of the corpus's language labels."""
    return fit_language_model(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    findings = BlobLedger(spark, new_run_folder(spark, "ledger")).scan(docs)
    return redact(docs, findings).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE dropout and flag whether its token IDs decode to the original text."""
    return encode(docs, load_piece_model()).select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "lossless"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage is checkpointed to ``<output_dir>/<stage>.parquet`` and read back, so a failure never recomputes
    earlier stages. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_run_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with logged(name):
            docs = write_table(
                stage(spark, docs, sf_dir), get_table_path(output_dir, name)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
