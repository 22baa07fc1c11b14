"""SentencePiece BPE encoding and decoding with deterministic BPE-dropout.

Dropout exposes a model to multiple segmentations of the same word. Merges are skipped based on a hash of the seed,
document, position and piece, so task retries produce identical tokens. Use a different seed for each epoch.
"""

import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from tracklift.functions.basics import ColumnOrName
from tracklift.llm.blocks import (
    to_list_array,
    apply_block_udf,
    sizes_to_offsets,
    expand_struct,
)
from tracklift.llm.corpus import sanitize_text
from tracklift.llm.merge_agenda import ABSORBED, MergeTable

DEFAULT_MODEL = "piece_bpe_32k.model"
ENCODING_BLOCK_BYTES = 1 << 18

# No piece spans a word and the following space, so long texts can be split there and encoded in chunks.
WORD_END_PATTERN = re.compile("[^ ] ")
PART_LENGTH = 1 << 18

# SentencePiece's whitespace marker and its decoded text for the unknown token.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

# Detects unsupported models: normalizing or non-BPE models encode this text differently from plain BPE.
PROBE_TEXT = "  The quick\tbrown \N{LATIN SMALL LIGATURE FI}sh,  unaccountably jumping 123 times\n"


class PieceModel:
    """A BPE vocabulary with byte fallback, stored as arrays that can be serialized to executors.

    ``vocab`` maps each piece that merging can produce to its ID and score. ``byte_pieces`` holds the token ID for
    each byte value, and ``token_bytes`` holds the decoded bytes for each token ID.
    """

    def __init__(
        self,
        vocab: dict[str, tuple[int, float]],
        byte_pieces: list[int],
        token_bytes: list[bytes],
        unk_id: int,
    ):
        self.merges = MergeTable(vocab)
        self.byte_pieces = np.array(byte_pieces, np.int32)
        self.decoded = pa.array(token_bytes, pa.binary())
        self.unknown = unk_id
        code_point_to_id = {
            ord(piece): piece_id
            for piece, (piece_id, _) in vocab.items()
            if len(piece) == 1
        }
        self.character_pieces = np.full(max(code_point_to_id) + 2, unk_id, np.int32)
        self.character_pieces[list(code_point_to_id)] = list(code_point_to_id.values())

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as token IDs. ``keys`` holds one unsigned integer per text to seed merge dropout."""
        chunks_per_text = [list(_split_into_chunks(text)) for text in texts]
        if len(texts) == sum(map(len, chunks_per_text)):
            return self._encode_together(texts, keys, dropout)
        encoded_texts = [
            [
                self._encode_together([chunk], key + start, dropout).values
                for start, chunk in chunks
            ]
            for chunks, key in zip(chunks_per_text, keys[:, None])
        ]
        ids = pa.concat_arrays([chunk for chunks in encoded_texts for chunk in chunks])
        return to_list_array(
            ids, sizes_to_offsets([sum(map(len, chunks)) for chunks in encoded_texts])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to UTF-8 bytes."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.decoded)), flat_ids, self.unknown
        )
        token_bytes = to_list_array(
            self.decoded.take(flat_ids),
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )
        joined = pc.binary_join(token_bytes, b"")
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )

    def _encode_together(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        # Prefix each text with a separator position, followed by the model's leading space if the text is non-empty.
        padded_texts = [f"  {text}" if text else " " for text in texts] + [" "]
        lengths = np.fromiter(map(len, padded_texts), np.int64)
        separator_offsets = sizes_to_offsets(lengths)[:-1]
        code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
        char_ids = self.character_pieces.take(code_points, mode="clip")
        char_ids[separator_offsets] = self.unknown
        base_keys = np.append(keys, np.uint64(0)) - separator_offsets.astype(np.uint64)
        position_keys = np.repeat(base_keys, lengths) + np.arange(
            len(char_ids), dtype=np.uint64
        )

        piece_ids = self.merges.merge(char_ids, position_keys, dropout)
        piece_ids[separator_offsets] = ABSORBED
        starts = np.flatnonzero(piece_ids != ABSORBED)
        ids, offsets = self._with_byte_fallback(
            piece_ids[starts].astype(np.int32), code_points[starts]
        )
        return to_list_array(ids, offsets[np.searchsorted(starts, separator_offsets)])

    def _with_byte_fallback(
        self, piece_ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand unknown characters into byte tokens. Return the token IDs and each input piece's offsets into them."""
        is_unknown = piece_ids == self.unknown
        unknown_code_points = code_points[is_unknown]
        token_counts = np.ones(len(piece_ids), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, side="right"
        )
        ids = np.repeat(piece_ids, token_counts)
        utf8_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.unknown] = self.byte_pieces[utf8_bytes]
        return ids, sizes_to_offsets(token_counts)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a local SentencePiece model, defaulting to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Only BPE models with byte fallback and no normalization decode losslessly, so other models are rejected.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_pieces = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    vocab, token_bytes = {}, [b""] * len(processor)
    for piece_id in range(len(processor)):
        if processor.is_byte(piece_id):
            token_bytes[piece_id] = bytes([byte_pieces.index(piece_id)])
        elif processor.is_unknown(piece_id):
            token_bytes[piece_id] = UNKNOWN_TEXT.encode()
        elif not processor.is_control(piece_id):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            vocab[piece], token_bytes[piece_id] = (
                piece_id,
                processor.get_score(piece_id),
            ), piece.encode()

    model = PieceModel(vocab, byte_pieces, token_bytes, processor.unk_id())
    probe_ids = model.encode(
        [PROBE_TEXT], np.zeros(1, np.uint64), dropout=0
    ).to_pylist()
    if (
        processor.unk_id() in byte_pieces
        or probe_ids != [processor.encode(PROBE_TEXT)]
        or any(map(WORD_END_PATTERN.search, vocab))
    ):
        raise ValueError(
            f"{path} is not a byte-pair model of words, with byte fallback and without normalization"
        )
    return model


def encode(
    documents: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and ``lossless`` (whether the text round-trips).

    Each merge is skipped with probability ``dropout``. At 0 the IDs match SentencePiece's, except that a literal
    whitespace marker (U+2581) is encoded as bytes to preserve it. Rows with the same ``key`` (including null) and
    text get the same IDs. Null or empty texts produce no tokens.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must lie between 0 and 1, not {dropout}")
    encoded = apply_block_udf(
        partial(_encode_block, model, dropout),
        "token_ids ARRAY<INT>, n_tokens BIGINT, lossless BOOLEAN",
        sanitize_text(),
        xxhash64(lit(seed).cast("long"), key),
        block_bytes=ENCODING_BLOCK_BYTES,
    )
    return expand_struct(documents, encoded)


def decode(model: PieceModel, token_ids: ColumnOrName = "token_ids") -> Column:
    """Decode token IDs to text. A null or empty list decodes to an empty string.

    Control IDs are skipped, null and out-of-vocabulary IDs become ``UNKNOWN_TEXT``, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return sanitize_text(decode_udf(token_ids))


def _split_into_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, chunk) pairs of about ``PART_LENGTH`` characters.

    The space between chunks is omitted because encoding restores it as the next chunk's leading space.
    """
    start = 0
    while (
        boundary := WORD_END_PATTERN.search(text, start + PART_LENGTH)
    ) and boundary.end() < len(text):
        yield start, text[start : boundary.end() - 1]
        start = boundary.end()
    yield start, text[start:]


def _encode_block(
    model: PieceModel, dropout: float, texts: pa.Array, keys: pa.Array
) -> dict:
    ids = model.encode(texts.to_pylist(), keys.to_numpy().view(np.uint64), dropout)
    lossless = pc.equal(model.decode(ids), texts.cast(pa.binary()))
    return {
        "token_ids": ids,
        "n_tokens": ids.value_lengths().cast(pa.int64()),
        "lossless": lossless,
    }
