"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles get similar fingerprints.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the similarity search, so
a group of exact duplicates costs the same as a single document.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    row_number,
    struct,
)

from tracklift.functions.basics import ColumnOrName
from tracklift.llm.blocks import apply_block_udf
from tracklift.llm.components import find_connected_components
from tracklift.llm.corpus import temp_column_name, sanitize_text
from tracklift.llm.joins import salted_join, with_membership_flag
from tracklift.llm.pigeonhole import FINGERPRINT_BITS, find_close_pairs
from tracklift.sources.scratch import materialize

SHINGLE_SEED = 42


def simhash(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts. A text shorter
    than ``shingle_words`` words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")
    return apply_block_udf(
        partial(_simhash_block, shingle_words),
        "fingerprint BIGINT",
        sanitize_text(text),
    )["fingerprint"]


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the minimum
    ``doc_id`` in the connected component. Texts without words are grouped like any others. ``component_id`` is null
    only if every ID in the group is null.
    """
    return _assign_groups(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the lowest ``doc_id`` (nulls last) in each near-duplicate group, with all its columns.

    Ties are broken by lowest fingerprint, then lowest text. If IDs are unique, rows are filtered by ID alone, which
    avoids recomputing fingerprints and shuffling the texts.
    """
    groups_df = materialize(_assign_groups(documents, shingle_words, max_distance))
    dedup_col = temp_column_name("copy")
    if groups_df.agg(count_distinct("doc_id") == count("*")).first()[0]:
        return (
            with_membership_flag(
                documents, groups_df.filter("doc_id != component_id"), dedup_col
            )
            .filter(~col(dedup_col))
            .drop(dedup_col)
        )

    canonical_df = (
        groups_df.filter("doc_id <=> component_id")
        .groupBy("root", "doc_id")
        .agg(F.min("fingerprint").alias("print"))
    )
    row_number_col = temp_column_name("position")
    return (
        documents.withColumn(
            dedup_col, struct("doc_id", simhash("text", shingle_words).alias("print"))
        )
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(dedup_col).orderBy("text")),
        )
        .filter(col(row_number_col) == 1)
        .join(
            canonical_df.select(struct("doc_id", "print").alias(dedup_col)),
            dedup_col,
            "left_semi",
        )
        .drop(dedup_col, row_number_col)
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the columns of ``find_near_duplicate_groups`` plus ``root``, the group's minimum fingerprint."""
    fingerprints_df = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    vertices_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id"))
    )
    roots_df = find_connected_components(
        find_close_pairs(vertices_df, max_distance)
    ).toDF("fingerprint", "root")

    components_df = vertices_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components_df = materialize(components_df)
    component_ids_df = components_df.groupBy("root").agg(
        F.min("lowest_id").alias("component_id")
    )
    assignments_df = salted_join(
        components_df.drop("lowest_id"),
        component_ids_df,
        ["root"],
        spread_by=["fingerprint"],
    )
    return salted_join(
        fingerprints_df, assignments_df, ["fingerprint"], spread_by=["doc_id"]
    )


def _simhash_block(shingle_words: int, texts: pa.Array) -> dict:
    fingerprints = b"".join(
        _simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    )
    return {"fingerprint": np.frombuffer(fingerprints, ">i8").astype(np.int64)}


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, FINGERPRINT_BITS)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()
