import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.support import load
from tracklift.llm import merge_agenda, tokenization
from tracklift.llm.tokenization import (
    DEFAULT_MODEL,
    SPACE_MARK,
    decode,
    encode,
    load_piece_model,
)

TEXTS = st.lists(
    st.text() | st.text("ab eth=-\n", max_size=150), min_size=1, max_size=4
)
SENTENCE = "The international community considered the unbelievable information."


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def make_random_keys(texts) -> np.ndarray:
    return np.random.default_rng(0).integers(2**64, size=len(texts), dtype=np.uint64)


@settings(deadline=None)
@given(texts=TEXTS)
def test_encode_without_dropout_matches_sentencepiece(model, library, texts):
    texts = [text.replace(SPACE_MARK, "") for text in texts]

    assert model.encode(
        texts, make_random_keys(texts), 0
    ).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_on_sample_documents_and_repetitive_text(
    model, library, tiny_dir
):
    texts = [
        *load(tiny_dir, "documents").text,
        "ab" * 5_000,
        " " * 333,
        "theinger" * 100,
    ]

    assert model.encode(
        texts, make_random_keys(texts), 0
    ).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(texts=TEXTS, dropout=st.floats(0, 1))
def test_encode_decode_round_trips_at_any_dropout(model, library, texts, dropout):
    token_ids = model.encode(texts, make_random_keys(texts), dropout)

    assert [text.decode() for text in model.decode(token_ids).to_pylist()] == texts
    assert [library.decode(sequence) for sequence in token_ids.to_pylist()] == texts


def test_lockstep_merge_matches_heap_merge(model, tiny_dir, monkeypatch):
    texts = list(load(tiny_dir, "documents").text[:20])
    lockstep_ids = model.encode(texts, make_random_keys(texts), 0.3)

    monkeypatch.setattr(merge_agenda, "LOCKSTEP_LENGTH", 1)

    assert model.encode(texts, make_random_keys(texts), 0.3).equals(lockstep_ids)


def test_chunked_encoding_matches_unchunked_encoding(model, monkeypatch):
    texts = [SENTENCE, "", "a   b 😀  c \n ", "ends with a space "]
    unchunked_ids = model.encode(texts, make_random_keys(texts), 0.3)

    monkeypatch.setattr(tokenization, "PART_LENGTH", 1)

    assert model.encode(texts, make_random_keys(texts), 0.3).equals(unchunked_ids)


def test_merges_are_skipped_at_configured_dropout_rate(model):
    # Each word has exactly one candidate merge: the leading space with the letter.
    text = " ".join(["a"] * 20_000)

    lengths = [
        len(model.encode([text], make_random_keys([text]), dropout)[0])
        for dropout in (0, 0.25, 1)
    ]

    assert lengths == [20_000, pytest.approx(25_000, abs=250), 40_000]


def test_encode_rejects_out_of_range_dropout(model, documents_of):
    with pytest.raises(ValueError, match="dropout"):
        encode(documents_of(["a"]), model, dropout=1.5)
