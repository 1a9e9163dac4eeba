"""Connected components and PageRank over edge tables with bigint node IDs."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, when, xxhash64

from flightstate.cluster import checkpoint

BATCHES_PER_MERGE = 50
ITERATIONS_PER_CHECKPOINT = 5
DANGLING_POOL_NODE = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component`, identified by the ID of one of its members.

    In each iteration, tasks merge the nodes connected within their own partition, and the graph is contracted
    to the edges between the merged groups. Each group is labelled by its member with the smallest hash, so even a
    long chain needs only a logarithmic number of iterations, and no task collects all edges of a high-degree node.
    """
    labels = None
    edges = checkpoint(edges.select("a", "b"))
    for seed in count():
        hashed = edges.repartitionByRange("a", "b").select(
            "a",
            "b",
            xxhash64("a", lit(seed)).alias("hash_a"),
            xxhash64("b", lit(seed)).alias("hash_b"),
        )
        candidates = hashed.sortWithinPartitions("a").mapInArrow(
            _merge_locally, "node bigint, leader bigint"
        )
        leaders = checkpoint(
            candidates.groupBy("node").agg(
                min_by("leader", xxhash64("leader", lit(seed))).alias("leader")
            )
        )
        if labels is None:
            labels = leaders.toDF("node", "component")
        else:
            labels = checkpoint(_relabel_nodes(labels, "component", leaders))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", leaders), "b", leaders
        ).filter(col("a") != col("b"))
        edges = checkpoint(contracted.distinct())
        if edges.isEmpty():
            return labels


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = df.join(leaders.toDF(column, "leader"), column, "left")
    return joined.withColumn(column, coalesce("leader", column)).select(*df.columns)


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on bounded chunks of edges, mapping each node to the reachable node with the smallest hash."""
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        _, first_indices, endpoints = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
        yield pa.record_batch({"node": nodes, "leader": nodes[parent]})


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of each `node` in the edges (`source`, `target`, `weight`). Scores sum to 1.

    A dangling node (one without outgoing edges) distributes its score across all nodes. A virtual node with ID -1
    pools these scores, so each iteration is a single join and sum with no global aggregate.
    """
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(0))
    )
    nodes = checkpoint(endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing")))
    node_count, dangling_count = nodes.agg(
        F.count("*"), count_if(col("outgoing") == 0)
    ).first()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))

    transitions = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .select("source", "target", (col("weight") / col("outgoing")).alias("share"))
        .union(nodes.select(lit(DANGLING_POOL_NODE), "node", lit(1 / node_count)))
    )
    transitions_to_pool = (
        transitions.join(nodes.withColumnRenamed("node", "target"), "target")
        .groupBy("source")
        .agg(
            lit(DANGLING_POOL_NODE),
            F.sum(when(col("outgoing") == 0, col("share")).otherwise(0.0)),
        )
    )
    transitions = checkpoint(transitions.union(transitions_to_pool))
    uniform_score = (
        when(col("node") == DANGLING_POOL_NODE, dangling_count).otherwise(1)
        / node_count
    )

    scores = (
        transitions.select(col("target").alias("node"))
        .distinct()
        .withColumn("score", uniform_score)
    )
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(
                scores.toDF("source", "score").hint("shuffle_hash"), "source"
            )
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("share") * col("score")).alias("inflow"))
            .select(
                "node",
                ((1 - damping) * uniform_score + damping * col("inflow")).alias(
                    "score"
                ),
            )
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = checkpoint(scores)
    return scores.filter(col("node") != DANGLING_POOL_NODE)
