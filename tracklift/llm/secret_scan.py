"""Incremental secret scanning over all file versions, scanning each distinct text at most once per rule.

Each text is a blob identified by its SHA-256 hash. A ledger records which rule versions have been applied to each blob
and their findings. Later runs scan new blobs, and rescan existing blobs only with new or modified rules. The module
uses only built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tracklift.functions.basics import make_struct
from tracklift.llm.corpus import temp_column_name, sanitize_text
from tracklift.llm.joins import salted_join, split_by_key_bitmap
from tracklift.llm.secret_rules import DEFAULT_RULES, SecretRule
from tracklift.llm.spans import replace_spans
from tracklift.sources import files
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import create_small_dataframe

LEDGER_SCHEMA = (
    "blob_id STRING, rule_versions ARRAY<STRING>, "
    "findings ARRAY<STRUCT<rule_version: STRING, start: BIGINT, end: BIGINT>>"
)
SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


def blob_id() -> Column:
    """Return the SHA-256 content hash of ``text``. Null and empty texts have the same hash."""
    return sha2(sanitize_text(), 256)


class BlobLedger:
    """Append-only scan history stored as Parquet. Records match offsets, never the secrets themselves.

    Each row is a self-contained result for one blob, so failed or repeated runs leave the ledger consistent and
    the next run picks up the remaining work.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def entries(self) -> DataFrame:
        if not files.exists(self.spark, self.folder):
            return create_small_dataframe(self.spark, [], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def scan(
        self,
        versions_df: DataFrame,
        address_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Update the ledger and return ``address_cols``, ``blob_id`` and ``spans`` for every input row.

        ``address_cols`` identify the location of each ``text``, such as a path and a commit. They may contain nulls
        or duplicates. Other columns are dropped. Spans have ``kind``, ``start`` and ``end`` (code points, end
        exclusive) and are sorted by start, then by the order of ``rules``. Null or empty texts have no spans.
        """
        if conflicting_cols := {"blob_id", "spans"} & {
            name.lower() for name in address_cols
        }:
            raise ValueError(
                f"An address column cannot be called {conflicting_cols.pop()}"
            )
        rules = list(dict.fromkeys(rules))
        locations_df = materialize(
            versions_df.select(*address_cols, blob_id().alias("blob_id"))
        )
        pending_df = materialize(self._pending(locations_df, address_cols, rules))
        if not pending_df.isEmpty():
            texts_df = versions_df.select(
                blob_id(), xxhash64(*address_cols), sanitize_text()
            ).toDF("blob_id", "place", "text")
            # Adding the location hash to the join key selects one copy per blob and avoids skew from hot blobs.
            unscanned_df = texts_df.join(
                pending_df, ["blob_id", "place"]
            ).dropDuplicates(["blob_id", "place"])
            _scan_blobs(unscanned_df, rules).write.mode("append").parquet(self.folder)
        findings_df = salted_join(
            locations_df, self._spans(rules), ["blob_id"], spread_by=address_cols
        )
        return findings_df.select(
            *address_cols,
            "blob_id",
            coalesce("spans", array().cast(SPANS_TYPE)).alias("spans"),
        )

    def _pending(
        self,
        locations_df: DataFrame,
        address_cols: Sequence[str],
        rules: Sequence[SecretRule],
    ) -> DataFrame:
        """Return the blobs to scan, each with its unapplied ``rule_versions`` and one location hash (``place``)."""
        scanned_df = (
            self.entries()
            .groupBy("blob_id")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        missing_versions = array_except(
            _rule_versions_literal(rules), coalesce("seen", array())
        )
        return (
            locations_df.groupBy("blob_id")
            .agg(F.min(xxhash64(*address_cols)).alias("place"))
            .join(scanned_df, "blob_id", "left")
            .select("blob_id", "place", missing_versions.alias("rule_versions"))
            .filter(size("rule_versions") > 0)
        )

    def _spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the sorted spans for each blob with findings from any of ``rules``."""
        kinds = lit([rule.kind for rule in rules]).cast("ARRAY<STRING>")
        sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))

        def to_span(finding: Column) -> Column:
            return make_struct(
                kind=element_at(kinds, finding["rule"]),
                start=finding["start"],
                end=finding["end"],
            )

        return (
            self.entries()
            .select("blob_id", inline("findings"))
            .withColumn(
                "rule",
                array_position(_rule_versions_literal(rules), col("rule_version")).cast(
                    "int"
                ),
            )
            .filter("rule > 0")
            .groupBy("blob_id")
            .agg(transform(sorted_findings, to_span).alias("spans"))
        )


def redact(
    versions_df: DataFrame,
    findings_df: DataFrame,
    address_cols: Sequence[str] = ("doc_id",),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the ``text`` spans found by ``BlobLedger.scan`` with ``mask``, preserving all rows and columns.

    Texts without findings, including nulls, are unchanged and almost always bypass the shuffle.
    """
    leaks_df = materialize(findings_df.filter(size("spans") > 0).distinct())
    candidates_df, clean_df = split_by_key_bitmap(versions_df, leaks_df, address_cols)

    # A struct join key is null-safe, so rows with null address columns still match their spans.
    key_col = temp_column_name("key")
    spans_col = temp_column_name("spans")
    keyed_df = candidates_df.withColumn(
        key_col, struct(*address_cols, blob_id().alias("blob_id"))
    )
    joined_df = keyed_df.join(
        leaks_df.select(struct(*address_cols, "blob_id"), "spans").toDF(
            key_col, spans_col
        ),
        key_col,
        "left",
    )
    redacted_text = when(col(spans_col).isNull(), col("text")).otherwise(
        replace_spans(sanitize_text(), spans_col, mask)
    )
    return clean_df.union(
        joined_df.withColumn("text", redacted_text).drop(key_col, spans_col)
    )


def _rule_versions_literal(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("ARRAY<STRING>")


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with its pending rules and return one ledger row per blob.

    Spark can extract regex matches and the gaps between them, but not their offsets. Offsets are therefore
    computed as a cumulative sum of gap and match lengths.
    """
    match_cols = {
        f"matches_{index}": when(
            array_contains("rule_versions", rule.version),
            regexp_extract_all("text", lit(rule.pattern), 0),
        )
        for index, rule in enumerate(rules)
    }
    match_metrics = concat(
        *(_measure_matches(rule, col(name)) for rule, name in zip(rules, match_cols))
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("blob_id", "place", "rule_version").orderBy("number")
    )
    finding = make_struct(
        rule_version=col("rule_version"),
        start=col("end") - col("length"),
        end=col("end"),
    )
    return (
        blobs_df.withColumns(match_cols)
        .select("blob_id", "place", "rule_versions", inline_outer(match_metrics))
        .withColumn("end", end_offset)
        .groupBy("blob_id", "place", "rule_versions")
        .agg(collect_list(when(col("is_kept"), finding)).alias("findings"))
        .drop("place")
    )


def _measure_matches(rule: SecretRule, matches: Column) -> Column:
    """Return each match's index, length, end offset from the previous match's end, and ``min_length`` check result."""
    pattern = lit(rule.pattern)
    groups = regexp_extract_all("text", pattern, rule.group) if rule.group else matches
    gaps = F.slice(split("text", pattern), 1, size(matches))

    def measure_match(match: Column, index: Column) -> Column:
        return make_struct(
            rule_version=lit(rule.version),
            number=index,
            length=length(match["whole"]),
            advance=length(match["gap"]) + length(match["whole"]),
            is_kept=length(match["group"]) >= rule.min_length,
        )

    zipped = arrays_zip(
        matches.alias("whole"), groups.alias("group"), gaps.alias("gap")
    )
    return when(size(matches) > 0, transform(zipped, measure_match)).otherwise(array())
