"""Tests for secret scanning and redaction. All credentials are dummy values."""

import random
import re
from collections import Counter

import pytest
from tracklift.llm.secret_rules import SecretRule
from tracklift.llm.secret_scan import BlobLedger, redact
from tracklift.llm.spans import replace_spans

HISTORY_SCHEMA = "path STRING, version INT, text STRING"
KEY_COLUMNS = ("path", "version")
DIGITS = SecretRule("digits", "[0-9]+")
CAPITALS = SecretRule("capitals", "[A-Z]+")

FORMAT_EXAMPLES = [
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-made-up-token",
    "AIza" + "x" * 35,
    "eyJxxxxxxxx.yyyyyyyy.zzzzzzzz",
    "://user:made-up@",
]


@pytest.fixture
def ledger(spark, tmp_path) -> BlobLedger:
    return BlobLedger(spark, str(tmp_path / "ledger"))


def count_scanned_pairs(ledger: BlobLedger) -> int:
    return sum(len(entry.rule_versions) for entry in ledger.entries().collect())


def test_scans_only_new_blob_rule_pairs(ledger, table):
    history = [("a", 1, "x 12"), ("a", 2, "x"), ("b", 1, "x 12"), ("b", 1, "x 12")]
    ledger.scan(table(HISTORY_SCHEMA, history), KEY_COLUMNS, [DIGITS])
    assert count_scanned_pairs(ledger) == 2

    history += [("moved", 3, "x 12"), ("a", 3, "AB 3")]
    ledger.scan(table(HISTORY_SCHEMA, history), KEY_COLUMNS, [DIGITS])
    assert count_scanned_pairs(ledger) == 3

    for _ in range(2):
        findings = ledger.scan(
            table(HISTORY_SCHEMA, history), KEY_COLUMNS, [DIGITS, CAPITALS]
        ).collect()
        assert count_scanned_pairs(ledger) == 6
    assert sorted(
        (row.path, row.version, [span.kind for span in row.spans]) for row in findings
    ) == [
        ("a", 1, ["digits"]),
        ("a", 2, []),
        ("a", 3, ["capitals", "digits"]),
        ("b", 1, ["digits"]),
        ("b", 1, ["digits"]),
        ("moved", 3, ["digits"]),
    ]


def test_modified_rule_triggers_rescan_and_drops_stale_findings(ledger, documents_of):
    ledger.scan(documents_of(["1 234"]), rules=[DIGITS])

    findings_df = ledger.scan(
        documents_of(["1 234"]), rules=[SecretRule("digits", "[0-9]+", min_length=2)]
    )

    assert list(map(tuple, findings_df.first().spans)) == [("digits", 2, 5)]


def test_scan_deduplicates_ledger_entries(ledger, documents_of):
    ledger.scan(documents_of(["1"]), rules=[DIGITS])
    ledger.entries().write.mode("append").parquet(ledger.folder)

    assert [
        len(row.spans)
        for row in ledger.scan(documents_of(["1"]), rules=[DIGITS]).collect()
    ] == [1]


def test_replace_spans_preserves_byte_order_mark_at_start_and_after_span(table):
    spans_df = table(
        "text STRING, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>",
        [("\ufeffa\ufeffb", [(1, 2)])],
    )

    assert (
        spans_df.select(replace_spans("text", "spans", "*")).first()[0]
        == "\ufeff*\ufeffb"
    )


def test_long_checksum_list_is_fully_redacted(spark, documents_of, tmp_path):
    # The checksums are dummy values.
    docs = documents_of(["".join(f"{i:032x} é.txt\n" for i in range(30_000))])

    redacted_df = redact(docs, BlobLedger(spark, f"{tmp_path}/ledger").scan(docs))

    assert Counter(redacted_df.first().text.splitlines()) == {
        "[REDACTED] é.txt": 30_000
    }
