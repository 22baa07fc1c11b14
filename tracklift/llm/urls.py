"""URL parsing and tokenization, and allowlist/blocklist rules for hosts and paths."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from tracklift.functions.basics import make_struct
from tracklift.llm.blocks import expand_struct
from tracklift.llm.corpus import lower_ascii, sanitize_text

ALLOW, BLOCK = "allow", "block"

URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
URL_PARTS = ("host", "path", "query")

# Hostname keywords that indicate advertising, adult, gambling, drug and piracy sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


class ListedRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_url_part(part: str) -> Column:
    """Extract the host, path or query from ``url``. Returns an empty string if the URL is null or has no ``://``."""
    return regexp_extract(sanitize_text("url"), URL_PATTERN, URL_PARTS.index(part) + 1)


def extract_url_tokens() -> Column:
    """Extract distinct alphabetic tokens from ``url``, lowercased and prefixed by URL part, e.g. ``host:casino``."""

    def tokenize_part(part: str) -> Column:
        words = regexp_extract_all(
            lower_ascii(extract_url_part(part)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(concat(*map(tokenize_part, URL_PARTS)))


def apply_listed_rules(pages_df: DataFrame, rules: Sequence[ListedRule]) -> DataFrame:
    """Add ``host`` and ``path``, plus ``rule`` and ``verdict`` from the longest matching rule (null if none matches).

    Ties go to the first rule in the list. A URL that is null or has no ``://`` gets an empty host and path.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            make_struct(rule=lit(rule.name), verdict=lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    parsed_df = pages_df.withColumns(
        {
            "host": lower_ascii(extract_url_part("host")),
            "path": extract_url_part("path"),
        }
    )
    return expand_struct(
        parsed_df,
        coalesce(
            *rule_matches, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
        ),
    )


def generate_weak_labels(
    pages_df: DataFrame,
    rules: Sequence[ListedRule],
    spam_words: Sequence[str] = SPAM_WORDS,
) -> DataFrame:
    """Return ``url`` and a heuristic ``verdict`` for every row, for mining rules from an unlabelled crawl.

    Hosts with a token in ``spam_words`` are blocked, listed URLs take their rule's verdict, and all others, including
    nulls, are allowed. These serve as negative examples: without them, blocklisting one site's German pages would
    produce a rule that blocks all German pages.
    """
    spam_tokens = lit([f"host:{word}" for word in spam_words]).cast("ARRAY<STRING>")
    verdict = coalesce(
        when(arrays_overlap(extract_url_tokens(), spam_tokens), BLOCK),
        "verdict",
        lit(ALLOW),
    )
    return apply_listed_rules(pages_df, rules).select("url", verdict.alias("verdict"))
