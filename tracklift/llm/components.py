"""Distributed connected components by star contraction (Kiveris et al., 2014). The graph need not fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from tracklift.llm.joins import salted_join
from tracklift.sources.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the minimum node ID in its component.

    ``edges_df`` must have two non-null integer columns. Each iteration redirects every edge to the minimum neighbour
    of its smaller endpoint, then contracts the connected edges within each batch into stars. Neither step adds edges,
    and the iteration count is logarithmic in the longest path length. Each iteration is materialized, so executor
    loss recomputes at most one.
    """
    src_col, dst_col = edges_df.columns
    stars_df = _contract_edges(
        edges_df.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
    )
    while not _has_converged(stars_df):
        parents_df = stars_df.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        joined_df = salted_join(stars_df, parents_df, ["root"], spread_by=["node"])
        stars_df = _contract_edges(
            joined_df.select("node", coalesce("parent", "root").alias("root"))
        )
    return stars_df


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
    return materialize(
        partitioned_df.mapInArrow(_contract_batches, "node BIGINT, root BIGINT")
    )


def _has_converged(stars_df: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a child and a root."""
    endpoints_df = stars_df.selectExpr("node", "1 AS has_root").union(
        stars_df.selectExpr("root", "0")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees_df.filter("has_root = 1 AND links > 1").count() == 0


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch into stars, carrying over the last node's star edge since its edges may span batches."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        star_edges = _build_star_edges(
            np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        )
        carryover = star_edges[:, -1:]
        yield pa.record_batch(list(star_edges[:, :-1]), ["node", "root"])
    yield pa.record_batch(list(carryover), ["node", "root"])


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Connect each non-root node in ``edges`` (one edge per column) to its component's minimum, sorted by node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return np.stack([nodes, nodes[root]]).compress(
        root != np.arange(len(nodes)), axis=1
    )
