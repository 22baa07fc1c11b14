import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tracklift.llm.blocks import expand_struct
from tracklift.llm.fingerprints import (
    Sketch,
    compare_versions,
    fingerprint,
    paragraph_digests,
)

DIGESTS = st.sets(st.integers(0, 2**64 - 1), max_size=30)


@pytest.fixture(scope="module")
def versions_of(table):
    return lambda pairs: table(
        "doc_id INT, old STRING, new STRING",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


@settings(deadline=None)
@given(DIGESTS, DIGESTS, DIGESTS)
def test_peel_returns_exact_set_difference_or_none(shared, old, new):
    old, new = old | shared, new | shared

    diff = (Sketch.parse(str(Sketch.of(old))) - Sketch.of(new)).peel()

    assert diff is None or (sorted(diff[0]), sorted(diff[1])) == (
        sorted(old - new),
        sorted(new - old),
    )
    assert diff is not None or len(old ^ new) > 1


def test_repeated_short_lines_have_unique_digests(versions_of):
    numeric_lines = "\n".join(list(map(str, range(1_000))) * 4)
    assert len(set(paragraph_digests(numeric_lines))) == 4_000

    diff = expand_struct(
        versions_of([(numeric_lines, "100")]), compare_versions("old", "new")
    ).first()

    assert (len(diff.removed), diff.added) == (3_999, [])
