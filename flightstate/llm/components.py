"""Connected components labeled by minimum node id, for graphs that may contain a giant component."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode

from flightstate.cluster import checkpoint, has_rows

LINKS_PER_SHARD = 1_000_000
BATCHES_PER_CHUNK = 100
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
STAR_EDGE_SCHEMA = "node bigint, parent bigint, node_shard bigint, parent_shard bigint, component bigint, moved boolean"


def union_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of `a[i]` and `b[i]` in place. `roots` maps each index to its set's minimum index."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(
    edges: DataFrame, links_per_shard: int = LINKS_PER_SHARD
) -> DataFrame:
    """Map each `node` of an edge list to its `component`. The minimum node of each component is omitted.

    Nodes are hash-partitioned into shards. In each iteration, a shard contracts the edges incident to its nodes into
    two-level stars: each node points to the minimum connected node in its own shard, and only that node points to
    the overall minimum. This avoids skew by keeping a giant component distributed across all shards. The algorithm
    converges when no edge changes, which takes a few iterations for clusters and logarithmically many for chains.
    """
    edges = checkpoint(edges.toDF("node", "parent"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(2 * edges.count() / links_per_shard))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            yield from _contract_to_stars(
                pa.Table.from_batches(chunk), num_shards
            ).to_batches()

    def contract_shard(incident_edges: pa.Table) -> pa.Table:
        stars = _contract_to_stars(incident_edges, num_shards)
        # An unchanged edge only needs to be emitted by the shard of one of its endpoints.
        is_local = stars["node_shard"].to_numpy() == incident_edges["shard"][0].as_py()
        return stars.filter(is_local | stars["moved"].to_numpy())

    stars = edges.coalesce(num_shards).mapInArrow(contract_partition, STAR_EDGE_SCHEMA)
    while True:
        endpoint_shard = explode(
            array_distinct(array("node_shard", "parent_shard"))
        ).alias("shard")
        stars = checkpoint(
            stars.select("node", "parent", endpoint_shard)
            .groupBy("shard")
            .applyInArrow(contract_shard, STAR_EDGE_SCHEMA)
        )
        if not has_rows(stars.filter("moved")):
            return stars.select("node", "component")


def _contract_to_stars(edges: pa.Table, num_shards: int) -> pa.Table:
    """Contract edges into two-level stars, preserving connectivity.

    An output edge is flagged as `moved` unless it was already its node's only edge to a smaller node.
    """
    pairs = np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    low, high = np.sort(endpoints.reshape(2, -1), axis=0)
    node_idx = np.arange(len(nodes))
    roots = node_idx.copy()
    union_groups(roots, low, high)

    shard = ((nodes.view(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(32)).astype(
        np.int64
    ) % num_shards
    _, local_roots, group_idx = np.unique(
        roots * num_shards + shard, return_index=True, return_inverse=True
    )
    parent = np.where(local_roots[group_idx] == node_idx, roots, local_roots[group_idx])
    moved = np.ones(len(nodes), bool)
    moved[high] = False
    moved[high[parent[high] != low]] = True
    columns = {
        "node": nodes,
        "parent": nodes[parent],
        "node_shard": shard,
        "parent_shard": shard[parent],
    }
    return pa.table({**columns, "component": nodes[roots], "moved": moved}).filter(
        parent != node_idx
    )
