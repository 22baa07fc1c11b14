"""Tests for lexicon matching and toxicity scoring. All insults and labelled texts are synthetic."""

import math
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tracklift.llm.lexicon import TermMatcher, normalize_text
from tracklift.llm.toxicity import ToxicityModel, fit_toxicity_model

PHRASES = st.lists(st.sampled_from(["a", "ab", "b"]), min_size=1, max_size=3).map(
    " ".join
)


@pytest.mark.parametrize(
    "disguised",
    [
        "LOSER",
        "l0s3r",
        "1oser",
        "lo$er",
        "lоsеr",
        "ｌｏｓｅｒ",
        "lo\N{ZERO WIDTH SPACE}ser",
        "_loser$$$!",
    ],
)
def test_obfuscated_spellings_normalize_to_plain_word(disguised):
    assert normalize_text(disguised) == normalize_text("loser")


def test_numbers_and_accents_are_not_normalized_to_ascii_letters():
    assert normalize_text("455, 7 é") == " # # é "


@given(
    st.lists(PHRASES, unique=True, max_size=6),
    st.integers(0, 3),
    st.lists(PHRASES, max_size=8),
)
def test_term_matcher_counts_match_brute_force(phrases, exception_count, fragments):
    exceptions = phrases[:exception_count]
    terms = phrases[exception_count:]
    words = " ".join(fragments).split()

    def find_spans(phrase: str) -> list[set[int]]:
        size = len(phrase.split())
        return [
            set(range(i, i + size))
            for i in range(len(words))
            if words[i : i + size] == phrase.split()
        ]

    exempt_spans = [span for phrase in exceptions for span in find_spans(phrase)]
    expected = [
        i
        for i, term in enumerate(terms)
        for span in find_spans(term)
        if not any(span <= e for e in exempt_spans)
    ]
    assert TermMatcher(terms, exceptions).hits(
        normalize_text(" ".join(words))
    ) == Counter(expected)


def test_fit_without_labels_keeps_default_lexicon(table, documents_of):
    labels = table("doc_id BIGINT, toxic INT", [(0, None), (5, 1)])

    assert fit_toxicity_model(documents_of(["a"]), labels) == ToxicityModel()


def test_empty_lexicon_matches_no_terms(documents_of):
    assert (
        ToxicityModel({}, (), bias=0.0)
        .predict(documents_of(["you idiot"]))
        .first()
        .score
        == 0.5
    )
