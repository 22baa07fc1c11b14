"""Shuffle large numbers of small integer records as compressed packets instead of individual Spark rows.

Each row adds tens of bytes of overhead, several times the size of a record such as a bigram.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tracklift.llm.blocks import mix64

PACKET_SCHEMA = "shard INT, fields INT, payload BINARY"

# Caps the shuffle partitions as the shard count grows with the data. Above it, tasks process several shards in turn.
MAX_TASKS = 50_000


def pack(records: np.ndarray, keys: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Hash-partition the int64 ``records`` by ``keys`` into one compressed packet per shard, preserving row order."""
    shard_ids = (mix64(keys.astype(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order].astype(np.int32)
    record_bytes = records.take(order, axis=0).view(np.uint8)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    # Transpose the bytes (byte shuffle) so that small integers and runs of equal values compress very well.
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = pa.array(
        [
            compress(record_bytes[start:end].T.tobytes())
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )
    field_counts = np.full(len(payloads), records.shape[1], np.int32)
    return pa.record_batch(
        {"shard": shard_ids[offsets[:-1]], "fields": field_counts, "payload": payloads}
    )


def unpack_records(packets: pa.Table, num_fields: int) -> np.ndarray:
    """Decompress and return the records that have ``num_fields`` fields, ignoring other packets."""
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = (
        packets["payload"]
        .filter(packets["fields"].to_numpy() == num_fields)
        .to_pylist()
    )
    chunks = [
        np.frombuffer(decompress(payload), np.uint8)
        .reshape(8 * num_fields, -1)
        .T.tobytes()
        for payload in payloads
    ]
    return np.frombuffer(b"".join(chunks), np.int64).reshape(-1, num_fields)


def apply_per_shard(
    packets: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group packets by shard and apply ``func`` to each group. A task holds one shard in memory at a time."""
    by_shard = packets.repartitionById(min(num_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    # Wrap in a lambda: Spark would count a bound method's ``self`` as a parameter and also pass the grouping key.
    return by_shard.applyInArrow(lambda shard_packets: func(shard_packets), schema)
