"""Connected components by iterative graph contraction.

Each task finds the components within its edge partition and proposes a leader for each. Every node
takes its lowest-hash candidate, and the edges between leaders form the next, much smaller graph.
The hash is reseeded at every level, so a path of any length contracts in a logarithmic number of
levels (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Edges are
partitioned by both endpoints, so high-degree nodes are spread across all tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from jobgauge.operators.skew import salted_join
from jobgauge.schemas import struct
from jobgauge.session import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``a, b`` with its ``component``, identified by a member node.

    Nodes with only self-loops are omitted. The result is materialised.
    """
    return _compute_components(edges, edges_per_task, level=0)


def _compute_components(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    edges = materialize(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    )
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    local_leaders = _merge_within_partitions(
        edges.repartition(num_partitions, "a", "b"), level
    )
    if num_partitions == 1:
        return materialize(local_leaders.toDF("node", "component"))

    min_hash_leader = min_by("leader", xxhash64("leader", lit(level)))
    leaders = materialize(
        local_leaders.groupBy("node").agg(min_hash_leader.alias("leader"))
    )
    for endpoint in ("a", "b"):
        joined = salted_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_components = _compute_components(
        edges, edges_per_task, level + 1
    ).withColumnRenamed("node", "leader")
    labelled = salted_join(leaders, leader_components, ["leader"], "left")
    component = coalesce("component", "leader").alias("component")
    return materialize(labelled.select("node", component))


def _merge_within_partitions(edges: DataFrame, level: int) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within each partition."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            batch.select([endpoint, f"{endpoint}_hash"])
            for batch in batches
            for endpoint in ("a", "b")
        ]
        if not chunks:
            return
        ordered_chunks = chunks[0::2] + chunks[1::2]
        nodes = pa.concat_arrays(
            [chunk.column(0) for chunk in ordered_chunks]
        ).dictionary_encode()
        codes = nodes.indices.to_numpy()
        hashes = np.empty(len(nodes.dictionary), np.int64)
        hashes[codes] = np.concatenate([chunk.column(1) for chunk in ordered_chunks])

        hash_order = np.argsort(hashes)
        left, right = np.split(np.argsort(hash_order)[codes], 2)
        parent = np.arange(len(hashes))
        while (parent[left] != parent[right]).any():
            low, high = np.sort([parent[left], parent[right]], axis=0)
            np.minimum.at(parent, high, low)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        sorted_nodes = nodes.dictionary.take(hash_order)
        yield pa.record_batch(
            [sorted_nodes, sorted_nodes.take(parent)], ["node", "leader"]
        )

    node_type = edges.schema["a"].dataType
    hash_cols = {
        f"{endpoint}_hash": xxhash64(endpoint, lit(level)) for endpoint in ("a", "b")
    }
    return edges.withColumns(hash_cols).mapInArrow(
        merge_partition, struct(node=node_type, leader=node_type)
    )
