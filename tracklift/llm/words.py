"""Vectorized tokenization of a batch of texts, without creating a Python object per token."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tracklift.llm.blocks import sizes_to_offsets, get_text_bytes

GAP, LETTER, SYMBOL = range(3)


def _build_byte_classes(symbols: str) -> bytes:
    return bytes(
        (
            LETTER
            if byte >= 0x80 or chr(byte).isalnum()
            else SYMBOL if chr(byte) in symbols else GAP
        )
        for byte in range(256)
    )


# A token is a maximal run of bytes of one non-GAP class. LETTER covers ASCII alphanumerics and all non-ASCII bytes.
WORDS_ONLY = _build_byte_classes("")
WORDS_AND_SYMBOLS = _build_byte_classes(string.punctuation)


@dataclass(frozen=True)
class WordBatch:
    """Flattened tokens for a batch of texts; the tokens of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    spellings: pa.Array
    bounds: np.ndarray
    # Byte offsets of each token in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash per token. Each distinct token is hashed only once."""
        encoded = self.spellings.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]


def split_words(
    texts: pa.Array, byte_classes: bytes = WORDS_ONLY, *, lower: bool = True
) -> WordBatch:
    """Tokenize non-null ``texts``, lowercasing ASCII letters if ``lower`` is set."""
    data, text_offsets = get_text_bytes(texts)
    raw = data.tobytes()
    classes = np.frombuffer(
        bytes([GAP]) + raw.translate(byte_classes) + bytes([GAP]), np.uint8
    )
    prev_class, next_class = classes[:-1], classes[1:]
    is_boundary = prev_class != next_class
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & (next_class != GAP))
    ends = np.flatnonzero(is_boundary & (prev_class != GAP))

    delimiters = bytes(byte for byte in range(256) if byte_classes[byte] == GAP)
    token_bytes = raw.translate(
        bytes(range(256)).lower() if lower else None, delimiters
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(token_bytes),
    ]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return WordBatch(tokens, np.searchsorted(starts, text_offsets), starts, ends)
