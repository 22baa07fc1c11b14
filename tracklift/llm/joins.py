"""Join helpers that handle key skew and avoid shuffling document text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tracklift.execution import get_shuffle_partitions
from tracklift.llm.corpus import temp_column_name

ROWS_PER_SALT = 256

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for at most 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000

# ID tables with up to this many rows (tens of megabytes) are broadcast instead of shuffled.
MAX_BROADCAST_IDS = 4_000_000

# Maximum 64-bit words in a broadcast key bitmap. Fits tens of millions of keys before false positives become common.
BITMAP_WORDS = 1 << 22


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Perform an inner or left join on ``keys``, salting the hot keys of ``rows`` to spread them across tasks.

    Rows with a hot key are salted by hashing the ``spread_by`` columns, and the matching rows of ``right_df`` are
    replicated for each salt. ``rows`` is scanned twice, so it should be materialized.
    """
    num_salts_col = temp_column_name("shares")
    salt_col = temp_column_name("share")
    max_salts = lit(get_shuffle_partitions(rows.sparkSession))
    hot_keys = broadcast(
        rows.groupBy(*keys)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias(num_salts_col))
        .filter(col(num_salts_col) > 1)
        .orderBy(desc(num_salts_col), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = least(coalesce(num_salts_col, lit(1)), max_salts)
    salted_df = rows.join(hot_keys, list(keys), "left").withColumn(
        salt_col, pmod(xxhash64(*spread_by), num_salts)
    )
    replicated_df = right_df.join(hot_keys, list(keys), "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(num_salts_col)
        .join(replicated_df.drop(num_salts_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def with_membership_flag(
    documents: DataFrame, members: DataFrame, flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, indicating whether the row's ``doc_id`` appears in ``members``.

    Text is shuffled only if ``members`` is too large to broadcast, and then only for rows that pass an ID bitmap filter.
    """
    member_col = temp_column_name("member")
    members = members.select(col("doc_id").cast(documents.schema["doc_id"].dataType))
    member_ids = members.toDF(member_col).distinct()

    def add_flag(rows: DataFrame, right_df: DataFrame) -> DataFrame:
        joined = rows.join(right_df, col("doc_id") == col(member_col), "left")
        return joined.withColumn(flag_col, col(member_col).isNotNull()).drop(member_col)

    if members.count() <= MAX_BROADCAST_IDS:
        return add_flag(documents, broadcast(member_ids))
    candidate_df, unmatched_df = split_by_key_bitmap(documents, members, ["doc_id"])
    return add_flag(candidate_df, member_ids).union(
        unmatched_df.withColumn(flag_col, lit(False))
    )


def split_by_key_bitmap(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``right_df`` on ``keys`` (null-safe) and those that definitely do not.

    Uses a broadcast bitmap of the hashed keys in ``right_df``, so neither result is shuffled and only the first
    needs an exact join.
    """
    word_col = temp_column_name("word")
    bits_col = temp_column_name("bits")
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = right_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    is_set = (word_index == col(word_col)) & (col(bits_col).bitwiseAND(mask) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi"), rows.join(
        broadcast(bitmap), is_set, "left_anti"
    )
