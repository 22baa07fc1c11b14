"""Parallel FP-growth (Li et al., 2008) over token sets, with support counted per label (allowed or blocked).

Spark ML's implementation collects all frequent tokens in one process and enumerates itemsets of every length, so it
needs a high minimum support. Here tokens stay distributed, and each conditional tree is mined to a bounded depth.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
)

from tracklift.llm.joins import salted_join
from tracklift.sources.scratch import materialize

ITEMSETS_PER_BATCH = 10_000

# (tokens, number of allowed URLs containing them, number of blocked URLs containing them)
CountedItemset = tuple[Sequence[str], int, int]


@dataclass(eq=False, slots=True)
class _FPTreeNode:
    token: str
    parent: Self | None
    allowed: int = 0
    blocked: int = 0

    def path_above(self) -> CountedItemset:
        tokens, node = [], self
        while node := node.parent:
            tokens.append(node.token)
        return tokens[::-1], self.allowed, self.blocked


def count_itemsets(token_sets: DataFrame, needed: int, max_tokens: int) -> DataFrame:
    """Sum ``allowed`` and ``blocked`` for each token and for sorted itemsets of up to ``max_tokens`` tokens.

    ``token_sets`` is a materialized table with both counts, ``tokens`` and a unique ``set_id``. A multi-token itemset
    must reach the minimum support ``needed`` for either label. Itemsets that occur with only one label are not
    extended, since their supersets add no information.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("allowed", "blocked")]
    occurrences = token_sets.select(
        "set_id", "allowed", "blocked", explode("tokens").alias("token")
    )
    token_counts = materialize(occurrences.groupBy("token").agg(*sum_exprs))
    singletons = token_counts.select(
        array("token").alias("tokens"), "allowed", "blocked"
    )
    if max_tokens < 2:
        return singletons

    is_extendable = (least("allowed", "blocked") > 0) & (
        greatest("allowed", "blocked") >= needed
    )
    extendable_tokens = token_counts.filter(is_extendable).select(
        "token", (col("allowed") + col("blocked")).alias("urls")
    )
    paths = (
        salted_join(occurrences, extendable_tokens, ["token"], ["set_id"], "inner")
        .groupBy("set_id", "allowed", "blocked")
        .agg(
            sort_array(collect_list(struct("urls", "token")), asc=False)["token"].alias(
                "path"
            )
        )
    )
    # Prefix paths contain only more frequent tokens and identical paths are merged, so hot tokens get the smallest trees.
    pattern_bases = (
        paths.select("*", posexplode("path").alias("depth", "token"))
        .filter("depth > 0")
        .groupBy("token", F.slice("path", 1, col("depth")).alias("above"))
        .agg(*sum_exprs)
        .repartition("token")
        .sortWithinPartitions("token")
    )
    mine_partition = partial(_mine_itemset_batches, needed, max_tokens)
    return singletons.union(
        pattern_bases.mapInArrow(
            mine_partition, "tokens ARRAY<STRING>, allowed BIGINT, blocked BIGINT"
        )
    )


def _mine_itemset_batches(
    needed: int, max_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    itemsets = chain.from_iterable(
        _mine_conditional_tree(
            [token],
            map(itemgetter("above", "allowed", "blocked"), pattern_base),
            needed,
            max_tokens,
        )
        for token, pattern_base in groupby(rows, itemgetter("token"))
    )
    while chunk := list(islice(itemsets, ITEMSETS_PER_BATCH)):
        yield pa.record_batch(dict(zip(("tokens", "allowed", "blocked"), zip(*chunk))))


def _mine_conditional_tree(
    suffix: Sequence[str],
    pattern_base: Iterable[CountedItemset],
    needed: int,
    max_tokens: int,
) -> Iterator[CountedItemset]:
    """Build the conditional FP-tree from ``pattern_base`` and yield the frequent extensions of ``suffix``."""
    header_table = defaultdict(dict)
    for path, allowed, blocked in pattern_base:
        parent = None
        for token in path:
            if not (node := header_table[token].get(parent)):
                node = header_table[token][parent] = _FPTreeNode(token, parent)
            node.allowed += allowed
            node.blocked += blocked
            parent = node

    for token, nodes_by_parent in header_table.items():
        tokens, nodes = sorted([*suffix, token]), nodes_by_parent.values()
        allowed = sum(node.allowed for node in nodes)
        blocked = sum(node.blocked for node in nodes)
        if max(allowed, blocked) >= needed:
            yield tokens, allowed, blocked
            if allowed and blocked and len(tokens) < max_tokens:
                yield from _mine_conditional_tree(
                    tokens, map(_FPTreeNode.path_above, nodes), needed, max_tokens
                )
