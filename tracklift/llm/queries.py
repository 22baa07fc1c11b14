"""Queries that run each operator over a folder of corpus tables with its production settings.

Each query takes a SparkSession and the folder. Where the result can be expressed in SQL, ``sql/<function name>.sql``
provides an independent DuckDB reference implementation, and the tests check that the two agree.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tracklift.llm.corpus import in_fold, read_corpus_table, read_documents
from tracklift.llm.cross_entropy import cross_entropy_difference
from tracklift.llm.decontamination import find_benchmark_passages, is_contaminated
from tracklift.llm.joins import with_membership_flag
from tracklift.llm.language_id import fit_language_model
from tracklift.llm.quality import fit_quality_model
from tracklift.llm.secret_rules import BASE_RULES
from tracklift.llm.secret_scan import BlobLedger
from tracklift.llm.simhash import find_near_duplicate_groups
from tracklift.llm.tokenization import encode, load_piece_model
from tracklift.llm.toxicity import fit_toxicity_model
from tracklift.llm.url_filter import classify_urls, mine_url_rules
from tracklift.llm.urls import ALLOW, BLOCK, ListedRule, generate_weak_labels
from tracklift.sources.scratch import new_run_folder

# The crawl's allowlist and blocklist rules, by host and path.
URL_LIST = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def load_sql_definition(name: str) -> str:
    """Load the reference SQL for the leading columns of query ``name``. It reads views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: matched words, matched items and spans to remove."""
    matches = find_benchmark_passages(
        read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(col("n_hit"), col("n_words")).alias("contaminated"),
        _format_spans(col("spans"), "start", "end").alias("removal_spans"),
    )


def dropout_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document with 10% BPE-dropout and flag whether the token ids decode back to its text."""
    encoded = encode(read_documents(spark, folder), load_piece_model())
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` fold from training."""
    documents = read_documents(spark, folder).withColumn("held_out", in_fold(2, 4))
    model = fit_language_model(documents.filter(~col("held_out")))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted without the labels of the 20% ``held_out`` fold."""
    documents = read_documents(spark, folder)
    return _apply_threshold(
        fit_toxicity_model(documents, _read_training_labels(spark, folder)).predict(
            documents
        ),
        threshold=0.5,
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the minimum id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 2.
    """
    groups = find_near_duplicate_groups(
        read_documents(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a network fitted without the labels of the 20% ``held_out`` fold."""
    documents = read_documents(spark, folder)
    return _apply_threshold(
        fit_quality_model(documents, _read_training_labels(spark, folder)).predict(
            documents
        ),
        threshold=0.3,
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets with a new ledger, returning all spans plus base-rule span counts and a digest."""
    findings = BlobLedger(spark, new_run_folder(spark, "ledger")).scan(
        read_documents(spark, folder)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            _format_spans(filter_spans(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def target_likeness_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cross-entropy under a model of high-quality documents minus that under a corpus model."""
    positive_labels = read_corpus_table(spark, folder, "labels").filter("quality = 1")
    return cross_entropy_difference(
        with_membership_flag(read_documents(spark, folder), positive_labels, "is_good"),
        col("is_good"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using ``URL_LIST``, falling back to rules mined from weak labels of all URLs."""
    pages = read_corpus_table(spark, folder, "pages")
    mined_rules = mine_url_rules(generate_weak_labels(pages, URL_LIST))
    classified = classify_urls(pages, URL_LIST, mined_rules).withColumn(
        "mined_rule", array_join("mined_rule", " ")
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").filter(~in_fold(0, 5))


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's ``fields`` with colons."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
