"""Tests for URL rule mining and filtering. All URLs and labels are synthetic."""

import random
from collections import Counter
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st
from tracklift.llm.url_filter import (
    MinedRule,
    TokenIndex,
    classify_urls,
    mine_url_rules,
)
from tracklift.llm.urls import ListedRule, generate_weak_labels

LABELLED_SCHEMA = "url STRING, verdict STRING"
PAGES_SCHEMA = "page_id INT, url STRING"
WORDS = ("free", "pills", "news", "shop", "win", "blog")


def make_labelled_paths(seed: int, count: int) -> list[tuple[list[str], str]]:
    """Generate random path tokens, labelled ``block`` only if they include both ``free`` and ``pills``."""
    rng = random.Random(seed)
    paths = [sorted(rng.sample(WORDS, 3)) for _ in range(count)]
    return [
        (words, "block" if {"free", "pills"} <= set(words) else "allow")
        for words in paths
    ]


def make_url(host_id: int, words: list[str]) -> str:
    return f"https://{host_id}/{'-'.join(words)}"


@given(
    st.lists(st.sets(st.sampled_from("abcdef"), min_size=1)),
    st.sets(st.sampled_from("abcdefg")),
)
def test_token_index_subset_lookup_matches_linear_scan(itemsets, tokens):
    assert TokenIndex(itemsets).contained_in(tokens) == [
        i for i, itemset in enumerate(itemsets) if itemset <= tokens
    ]


def test_mined_rules_match_brute_force(table):
    examples = make_labelled_paths(0, 300)
    rows = [
        (make_url(i, words), verdict) for i, (words, verdict) in enumerate(examples)
    ]

    mined_rules = mine_url_rules(
        table(
            LABELLED_SCHEMA, [*rows, *rows[:50], (None, None), (rows[0][0], "maybe")]
        ),
        0.04,
        0.85,
    )

    support = Counter(
        (itemset, label)
        for words, label in examples
        for k in (1, 2, 3)
        for itemset in combinations(words, k)
    )
    confidence = {
        key: count / (support[key[0], "allow"] + support[key[0], "block"])
        for key, count in support.items()
    }
    strong_rules = {
        key for key in support if support[key] >= 12 and confidence[key] >= 0.85
    }
    assert set(mined_rules) == {
        (
            tuple(f"path:{word}" for word in itemset),
            label,
            support[itemset, label],
            confidence[itemset, label],
        )
        for itemset, label in strong_rules
        if not any(
            set(other) < set(itemset)
            and confidence[other, label] >= confidence[itemset, label]
            for other, _ in strong_rules
        )
    }
    assert [rule.confidence for rule in mined_rules] == sorted(
        (rule.confidence for rule in mined_rules), reverse=True
    )


def test_itemset_is_mined_regardless_of_token_position_in_long_urls(table):
    rng = random.Random(0)
    blocked_itemset = {"a", "h", "p"}
    paths = [rng.sample("abcdefghijklmnop", 12) for _ in range(200)]
    rows = [
        (make_url(i, words), "block" if blocked_itemset <= set(words) else "allow")
        for i, words in enumerate(paths)
    ]

    assert [
        rule.tokens for rule in mine_url_rules(table(LABELLED_SCHEMA, rows), 0.2)
    ] == [("path:a", "path:h", "path:p")]


def test_weak_labels_apply_host_keywords_then_listed_rules_and_default_to_allow(table):
    listed_rules = [
        ListedRule("block", "a.org", "/de/"),
        ListedRule("allow", "net", "/"),
    ]
    expected = {
        "x://Big-CASINO.net/": "block",
        "x://a.org/de/": "block",
        "x://roads.org/casino": "allow",
        "casino": "allow",
        None: "allow",
    }

    assert (
        dict(
            generate_weak_labels(
                table(PAGES_SCHEMA, enumerate(expected)), listed_rules
            ).collect()
        )
        == expected
    )


def test_rare_spam_hosts_are_blocked_despite_high_volume_clean_host(table):
    page_counts = {
        "news.example.com": 5000,
        "cheap-pills.example.com": 6,
        "poker.example.com": 1,
        "tiny.example.com": 1,
    }
    pages_df = table(
        PAGES_SCHEMA,
        enumerate(
            f"x://{host}/{i}"
            for host, count in page_counts.items()
            for i in range(count)
        ),
    )

    classified_df = classify_urls(
        pages_df, [], mine_url_rules(generate_weak_labels(pages_df, []))
    )

    blocked_counts = Counter(
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    )
    assert blocked_counts == {"cheap-pills.example.com": 6, "poker.example.com": 1}


def test_adding_unrelated_urls_preserves_mined_rules(table):
    rows = [
        (make_url(i, words), verdict)
        for i, (words, verdict) in enumerate(make_labelled_paths(0, 60))
    ]
    unrelated = [(f"x://hot/{i}", "allow") for i in range(5000)]

    base_rules, combined_rules = (
        set(mine_url_rules(table(LABELLED_SCHEMA, data)))
        for data in (rows, rows + unrelated)
    )

    assert ("path:free", "path:pills") in {rule.tokens for rule in base_rules}
    assert combined_rules == base_rules | {MinedRule(("host:hot",), "allow", 5000, 1.0)}
