"""Fixed-size fingerprints for identifying the paragraphs that changed between two versions of a text.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's paragraph digests.
Subtracting two tables cancels their shared paragraphs, so the required table size depends on the number of
changes rather than the length of the texts.
"""

import base64
import operator
import struct
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tracklift.functions.basics import ColumnOrName
from tracklift.llm.blocks import apply_block_udf
from tracklift.llm.corpus import sanitize_text

# Each digest hashes to one cell per band. A stored fingerprint can recover about a dozen changed paragraphs.
BANDS = 3
STORED_CELLS = 8 * BANDS

CHANGES_SCHEMA = "removed ARRAY<STRING>, added ARRAY<STRING>, likeness DOUBLE"


def fingerprint(text: ColumnOrName = "text") -> Column:
    """Return a Base64 fingerprint of a text's non-empty lines, ignoring their order. Null is treated as empty."""
    return apply_block_udf(
        _fingerprint_block, "fingerprint STRING", sanitize_text(text)
    )["fingerprint"]


def compare_versions(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Diff two texts using their sketches, doubling the sketch size until the difference can be decoded.

    Returns a struct with ``old_fingerprint`` and ``new_fingerprint``; the sorted digests of ``removed`` and ``added``
    paragraphs; ``likeness``, the Jaccard similarity; and the number of ``cells`` required. A paragraph is a non-empty
    line, and duplicates count separately. Null is treated as empty, and two empty texts have a similarity of 1.
    """
    schema = (
        f"old_fingerprint STRING, new_fingerprint STRING, {CHANGES_SCHEMA}, cells INT"
    )
    return apply_block_udf(
        _compare_versions_block, schema, sanitize_text(old), sanitize_text(new)
    )


def compare_fingerprints(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Compute ``removed``, ``added`` and ``likeness`` from two stored fingerprints, without reading the texts.

    All three are null if there are too many changes to decode; only those pairs need ``compare_versions``. A null
    fingerprint represents a missing version and is treated as empty.
    """
    return apply_block_udf(
        _compare_fingerprints_block,
        CHANGES_SCHEMA,
        sanitize_text(old),
        sanitize_text(new),
    )


def paragraph_digests(text: str) -> list[int]:
    """Return a 64-bit digest per paragraph. Duplicates are numbered because equal digests would cancel under XOR."""
    line_counts = Counter(text.encode().split(b"\n"))
    del line_counts[b""]
    # Hash the occurrence index with the line. As a seed, it would let short lines collide and never decode at any size.
    numbered_lines = (
        b"%b\n%d" % (line, occurrence)
        for line, count in line_counts.items()
        for occurrence in range(count)
    )
    return list(map(xxhash.xxh3_64_intdigest, numbered_lines))


@dataclass
class Sketch:
    """An invertible Bloom lookup table. Each cell stores a count, the XOR of its digests and the XOR of their checksums."""

    counts: list[int]
    digests: list[int]
    checksums: list[int]

    @classmethod
    def of(cls, digests: Iterable[int], num_cells: int = STORED_CELLS) -> "Sketch":
        sketch = cls([0] * num_cells, [0] * num_cells, [0] * num_cells)
        for digest in digests:
            sketch._add(digest, 1, *sketch._place(digest))
        return sketch

    @classmethod
    def parse(cls, encoded: str) -> "Sketch":
        if not encoded:
            return cls.of([])
        return cls(
            *map(list, zip(*struct.iter_unpack("<iQI", base64.b64decode(encoded))))
        )

    def __str__(self) -> str:
        cells = map(
            struct.Struct("<iQI").pack, self.counts, self.digests, self.checksums
        )
        return base64.b64encode(b"".join(cells)).decode()

    def __len__(self) -> int:
        return sum(self.counts) // BANDS

    def __sub__(self, other: "Sketch") -> "Sketch":
        return Sketch(
            list(map(operator.sub, self.counts, other.counts)),
            list(map(operator.xor, self.digests, other.digests)),
            list(map(operator.xor, self.checksums, other.checksums)),
        )

    def peel(self) -> tuple[list[int], list[int]] | None:
        """Decode a difference sketch in place and return its positive and negative digests, or None on failure.

        A pure cell holds exactly one digest. Removing that digest from its other cells may make them pure as well.
        """
        digests_by_sign = {1: [], -1: []}
        pending_cells = list(range(len(self.counts)))
        while pending_cells:
            cell = pending_cells.pop()
            sign = self.counts[cell]
            digest = self.digests[cell]
            if sign in digests_by_sign:
                checksum, cells = self._place(digest)
                if checksum == self.checksums[cell] and cell in cells:
                    digests_by_sign[sign].append(digest)
                    self._add(digest, -sign, checksum, cells)
                    pending_cells += cells
        return (
            None
            if any(self.counts) or any(self.digests)
            else (digests_by_sign[1], digests_by_sign[-1])
        )

    def _place(self, digest: int) -> tuple[int, list[int]]:
        """Return a digest's checksum and cell indices. The band width seeds the hash, so retries are independent."""
        width = len(self.counts) // BANDS
        checksum, *band_hashes = struct.unpack(
            "<4I", xxhash.xxh3_128_digest(digest.to_bytes(8), width)
        )
        return checksum, [
            band * width + band_hash % width
            for band, band_hash in enumerate(band_hashes)
        ]

    def _add(
        self, digest: int, count: int, checksum: int, cells: Iterable[int]
    ) -> None:
        for cell in cells:
            self.counts[cell] += count
            self.digests[cell] ^= digest
            self.checksums[cell] ^= checksum


def _changes(old: Sketch, new: Sketch) -> dict:
    """Return the ``CHANGES_SCHEMA`` fields, or an empty dict if the sketches are too small to decode."""
    if (decoded := (old - new).peel()) is None:
        return {}
    removed, added = (
        [f"{digest:016x}" for digest in sorted(digests)] for digests in decoded
    )
    union_size = len(old) + len(added)
    return {
        "removed": removed,
        "added": added,
        "likeness": (len(old) - len(removed)) / union_size if union_size else 1.0,
    }


def _compare_texts(old_text: str, new_text: str) -> dict:
    version_digests = paragraph_digests(old_text), paragraph_digests(new_text)
    old, new = (Sketch.of(digests) for digests in version_digests)
    num_cells, changes = STORED_CELLS, _changes(old, new)
    while not changes:
        num_cells *= 2
        # Decoding needs one cell per change, and the difference in paragraph counts is a lower bound on the changes.
        if num_cells >= abs(len(old) - len(new)):
            changes = _changes(
                *(Sketch.of(digests, num_cells) for digests in version_digests)
            )
    return {
        "old_fingerprint": str(old),
        "new_fingerprint": str(new),
        **changes,
        "cells": num_cells,
    }


def _fingerprint_block(texts: pa.Array) -> dict:
    return {
        "fingerprint": [
            str(Sketch.of(paragraph_digests(text))) for text in texts.to_pylist()
        ]
    }


def _compare_versions_block(old: pa.Array, new: pa.Array) -> dict:
    results = list(map(_compare_texts, old.to_pylist(), new.to_pylist()))
    return _records_to_columns(
        results,
        ["old_fingerprint", "new_fingerprint", "removed", "added", "likeness", "cells"],
    )


def _compare_fingerprints_block(old: pa.Array, new: pa.Array) -> dict:
    results = list(
        map(
            _changes,
            map(Sketch.parse, old.to_pylist()),
            map(Sketch.parse, new.to_pylist()),
        )
    )
    return _records_to_columns(results, ["removed", "added", "likeness"])


def _records_to_columns(records: Sequence[dict], fields: Sequence[str]) -> dict:
    return {field: [record.get(field) for record in records] for field in fields}
