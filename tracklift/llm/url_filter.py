"""Judging the URLs that no list covers, by the token combinations that go with a verdict on labelled ones.

FP-growth finds the combinations. Those with enough support and confidence become rules, and the strongest rule that
a URL contains decides it, as in classification by association (Liu, Hsu and Ma, 1998).
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    arrow_udf,
    bit_get,
    bool_or,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tracklift.llm.corpus import temp_column_name
from tracklift.llm.fp_growth import count_itemsets
from tracklift.llm.joins import salted_join
from tracklift.llm.urls import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_listed_rules,
    extract_url_tokens,
)
from tracklift.sources.scratch import materialize

# Up to so many rules are sent to every executor, so that judging shuffles nothing. More are joined by their tokens.
MAX_BROADCAST_RULES = 100_000


class MinedRule(NamedTuple):
    tokens: tuple[str, ...]
    verdict: str
    # The labelled URLs that have the tokens and the verdict: their number, and their share of those with the tokens.
    support: int
    confidence: float


class RuleTable:
    """Any number of rules, stored as ``rows`` with the fields of ``MinedRule``. Iterating gives the strongest first."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.select(*MinedRule._fields)

    def __iter__(self) -> Iterator[MinedRule]:
        ordered = self.rows.orderBy(_rule_sort_key()).toLocalIterator(
            prefetchPartitions=True
        )
        return (MinedRule(tuple(tokens), *others) for tokens, *others in ordered)


class TokenIndex:
    """An inverted index of token combinations. Each is filed under the one of its tokens that the fewest share."""

    def __init__(self, token_sets: Iterable[Sequence[str]]):
        self.combinations = [frozenset(tokens) for tokens in token_sets]
        holders = Counter(token for tokens in self.combinations for token in tokens)
        self.filed = defaultdict(list)
        for number, tokens in enumerate(self.combinations):
            self.filed[min(sorted(tokens), key=holders.get)].append(number)

    def contained_in(self, tokens: Iterable[str]) -> list[int]:
        """The numbers of the combinations that ``tokens`` has in full, ascending."""
        tokens = set(tokens)
        candidates = (
            number for token in tokens for number in self.filed.get(token, ())
        )
        return sorted(
            number for number in candidates if self.combinations[number] <= tokens
        )


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.0,
    min_confidence: float = 0.95,
    max_tokens: int = 3,
    min_urls: int = 5,
    min_host_urls: int = 1,
) -> RuleTable:
    """Rules of up to ``max_tokens`` tokens from all rows of ``labelled`` (``url``, ``verdict``).

    A rule must hold for ``min_urls`` labelled URLs, however many others there are, and be more confident than every
    shorter rule within it. ``min_support`` can ask for a share of all labelled URLs as well. A rule that blocks one
    host token needs only ``min_host_urls``, since a bad site may have very few pages in a crawl.

    A repeated row counts once, and one whose verdict is neither ``allow`` nor ``block`` not at all. Without labels
    there are no rules. The result lasts until the application ends; write its ``rows`` to keep it.
    """
    urls = (
        labelled.filter(col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    is_block = col("verdict") == BLOCK
    support = col("support")
    token_sets = materialize(
        urls.select(extract_url_tokens().alias("tokens"), "verdict")
        .groupBy("tokens")
        .agg(count_if(~is_block).alias("allowed"), count_if(is_block).alias("blocked"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    url_count = col("allowed") + col("blocked")
    needed = min_urls
    if min_support:
        needed = max(
            math.ceil(min_support * (token_sets.agg(F.sum(url_count)).first()[0] or 0)),
            min_urls,
        )

    outcomes = create_map(lit(ALLOW), "allowed", lit(BLOCK), "blocked")
    blocks_host = (
        is_block & (size("tokens") == 1) & col("tokens")[0].startswith("host:")
    )
    rules = materialize(
        count_itemsets(token_sets, needed, max_tokens)
        .select("*", explode(outcomes).alias("verdict", "support"))
        .select(
            "tokens", "verdict", "support", (support / url_count).alias("confidence")
        )
        .filter((support >= needed) | (blocks_host & (support >= min_host_urls)))
        .filter(col("confidence") >= min_confidence)
    )
    return RuleTable(materialize(_prune_redundant_rules(rules)))


def classify_urls(
    pages: DataFrame,
    listed: Sequence[ListedRule],
    mined: RuleTable | Sequence[MinedRule],
    default: str = ALLOW,
) -> DataFrame:
    """Add the columns of ``apply_listed_rules``, with a ``verdict`` for every ``url``, and ``mined_rule``.

    A listed rule decides if one fits. Otherwise the first of ``mined`` that the URL contains does, and
    ``mined_rule`` has its tokens. All other URLs, the null and malformed ones among them, get ``default``.
    """
    found = temp_column_name("found")
    address = temp_column_name("address")
    judged = apply_listed_rules(pages, listed)
    is_unlisted = col("rule").isNull()
    if isinstance(mined, RuleTable) and mined.rows.count() > MAX_BROADCAST_RULES:
        strongest = _match_best_rule_by_join(
            judged.filter(is_unlisted).select("url"), mined.rows
        ).toDF(address, found)
        judged = judged.join(strongest, col("url") == col(address), "left").drop(
            address
        )
    else:
        judged = judged.withColumn(
            found,
            _match_best_rule_by_lookup(
                when(is_unlisted, extract_url_tokens()), list(mined)
            ),
        )
    return (
        judged.withColumn(
            "verdict", coalesce("verdict", col(found)["verdict"], lit(default))
        )
        .withColumn("mined_rule", col(found)["tokens"])
        .drop(found)
    )


def _rule_sort_key() -> Column:
    """Least for the strongest rule: by confidence, support and length."""
    return struct(
        (-col("confidence")).alias("doubt"),
        (-col("support")).alias("rarity"),
        size("tokens").alias("length"),
        "tokens",
        "verdict",
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop the rules that are no more confident than a shorter one within them."""
    masks = sequence(lit(1), F.pow(lit(2), size("tokens")).cast("long") - 2)
    parts = (
        rules.filter(size("tokens") > 1)
        .withColumn("mask", explode(masks))
        .withColumn(
            "part", F.filter("tokens", lambda _, place: bit_get("mask", place) == 1)
        )
    )
    shorter = rules.select(
        col("tokens").alias("part"),
        "verdict",
        col("confidence").alias("part_confidence"),
    )
    pairs = salted_join(parts, shorter, ["part", "verdict"], ["tokens"], "inner")
    return rules.join(
        pairs.filter("part_confidence >= confidence"),
        ["tokens", "verdict"],
        "left_anti",
    )


def _match_best_rule_by_lookup(tokens: Column, mined: Sequence[MinedRule]) -> Column:
    index = TokenIndex(rule.tokens for rule in mined)
    outcomes = pa.array(
        [{"tokens": rule.tokens, "verdict": rule.verdict} for rule in mined],
        pa.struct({"tokens": pa.list_(pa.string()), "verdict": pa.string()}),
    )

    @arrow_udf("struct<tokens: array<string>, verdict: string>")
    def strongest(token_lists: pa.Array) -> pa.Array:
        firsts = [
            min(index.contained_in(own or ()), default=None)
            for own in token_lists.to_pylist()
        ]
        return outcomes.take(pa.array(firsts, pa.int32()))

    return strongest.asNondeterministic()(tokens)


def _match_best_rule_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct ``url`` that contains a rule, with the strongest that it does.

    The index has one row for each beginning of a rule's sorted tokens. A URL follows it a token at a time, so that it
    never meets all the rules that share a common token.
    """
    is_whole = col("length") == size("tokens")
    index = materialize(
        rules.withColumn("length", explode(sequence(lit(1), size("tokens"))))
        .groupBy(F.slice(sort_array("tokens"), 1, col("length")).alias("beginning"))
        .agg(
            F.min(when(is_whole, _rule_sort_key())).alias("found"),
            bool_or(~is_whole).alias("goes_on"),
        )
    )
    later = F.filter(
        extract_url_tokens(),
        lambda token: token > coalesce(array_max("beginning"), lit("")),
    )
    unfinished = urls.distinct().withColumn("beginning", lit([]).cast("ARRAY<STRING>"))
    steps = []
    while not steps or not unfinished.isEmpty():
        tried = unfinished.withColumn("token", explode(later)).select(
            "url", array_append("beginning", col("token")).alias("beginning")
        )
        entries = index.filter(size("beginning") == len(steps) + 1)
        steps.append(
            materialize(salted_join(tried, entries, ["beginning"], ["url"], "inner"))
        )
        unfinished = steps[-1].filter("goes_on")
    return materialize(
        reduce(DataFrame.union, steps)
        .filter("found IS NOT NULL")
        .groupBy("url")
        .agg(F.min("found"))
    )
