"""Detection of hot (skewed) keys, which have too many rows to shuffle without pre-aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, count, lit, xxhash64

from tracklift.execution import get_shuffle_partitions

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_FRACTION = 0.1

# Size of the top-k sketch used to detect hot keys. Any key it misses accounts for fewer than 1 in 2,000 rows.
_SKETCHED_KEYS = 10_000


def is_hot(df: DataFrame, key: str, all_if: Column | bool = False) -> Column:
    """Return a predicate matching rows with a hot ``key``, or all rows if the aggregate ``all_if`` is true.

    Scans ``df`` once. The counts are approximate, so use the predicate only to choose a shuffle strategy, never in a
    way that affects results.
    """
    # The hash is never null, so null keys are grouped like any other key.
    key_hash = xxhash64(key)
    sketch_size = lit(_SKETCHED_KEYS)
    row_count, top_keys, all_hot = df.agg(
        count("*"),
        call_function("approx_top_k", key_hash, sketch_size, sketch_size),
        lit(all_if),
    ).first()
    if all_hot:
        return lit(True)
    threshold = _HOT_KEY_FRACTION * row_count / get_shuffle_partitions(df.sparkSession)
    return key_hash.isin(
        [value for value, frequency in top_keys if frequency > threshold]
    )
