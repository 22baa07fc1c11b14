import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tracklift.llm.fm_index import END, FMIndex, build_suffix_array

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=4)),
)
def test_fm_index_occurrences_match_brute_force(symbols, phrases):
    padded = np.array(
        [[END] * (4 - len(phrase)) + phrase for phrase in phrases], int
    ).reshape(-1, 4)

    occurrences = FMIndex(np.array(symbols, int), alphabet_size=5).occurrences(padded)

    assert sorted(zip(*occurrences)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


def test_suffix_array_is_sorted_when_input_is_too_large_for_packed_keys():
    base_symbols = np.random.default_rng(0).integers(1, 200, 1_100_000)
    symbols = np.concatenate(
        [base_symbols.reshape(-1, 20).repeat(2, axis=0).ravel(), [END]]
    )

    suffixes = build_suffix_array(symbols)

    rank = np.append(np.argsort(suffixes), 0)
    assert (np.diff(symbols[suffixes] * len(symbols) + rank[suffixes + 1]) > 0).all()


def brute_force_matches(
    text: str, items: list[tuple[int, str]], ngram_size: int
) -> tuple:
    def find_words(content: str) -> list[re.Match]:
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", content.encode().lower().decode()
            )
        )

    words = find_words(text)
    matched_positions = set()
    matched_ids = set()
    doc_tokens = [word[0] for word in words]
    for item_id, item_text in items:
        item_tokens = [word[0] for word in find_words(item_text)]
        for ngram in (
            item_tokens[i : i + ngram_size]
            for i in range(max(len(item_tokens) - ngram_size, 0) + 1)
        ):
            for start in range(len(words)):
                if doc_tokens[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(str(item_id))
    starts = [
        words[i].start()
        for i in sorted(matched_positions)
        if i - 1 not in matched_positions
    ]
    ends = [
        words[i].end()
        for i in sorted(matched_positions)
        if i + 1 not in matched_positions
    ]
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        list(zip(starts, ends)),
    )
