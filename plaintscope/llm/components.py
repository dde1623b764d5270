"""Connected components using union-find within partitions and graph contraction across them."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, xxhash64

from plaintscope.llm.corpus import Batches, map_batches, saved

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the (a, b) edge list with its ``component``, the lowest connected id.

    Each task runs union-find on about ``task_edges`` edges at a time. The roots of trees that share
    a node are linked to form a contracted graph, and this repeats until the graph fits in one task.
    A node's edges need not be co-located, so those of high-degree nodes are also spread over tasks.
    """
    parents_by_level = []
    for level in itertools.count():
        edges = saved(edges, "edges")
        if edges.count() <= task_edges:
            break
        # Partition by one endpoint's hash, reseeded at each level, to co-locate adjacent edges.
        partition_key = least(*(xxhash64(lit(level), endpoint) for endpoint in "ab"))
        partitioned_edges = (
            edges.withColumn("place", partition_key)
            .hint("rebalance", "place")
            .drop("place")
        )
        trees = saved(_compute_local_components(partitioned_edges, task_edges), "trees")
        parents = saved(
            trees.groupBy("node").agg(F.min("component").alias("parent")), "parents"
        )
        parents_by_level.append(parents)
        edges = (
            trees.join(parents, "node")
            .filter("component != parent")
            .selectExpr("component AS a", "parent AS b")
            .distinct()
        )

    labels = saved(
        _compute_local_components(edges.coalesce(1), task_edges), "components"
    )
    for parents in reversed(parents_by_level):
        joined_df = parents.join(
            labels.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels = joined_df.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
        labels = saved(labels, "components")
    return labels


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` label for each row's ``node``. Isolated nodes use their own id."""
    joined_df = df.join(labels, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the lowest id in each node's component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _compute_local_components(edges: DataFrame, task_edges: int) -> DataFrame:
    def find_components(buffer: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        return union_find(
            *(col.to_numpy() for col in pa.concat_batches(buffer).columns)
        )

    def process_partition(batches: Batches) -> Iterator:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= task_edges:
                yield find_components(buffer)
                buffer = []
        if buffer:
            yield find_components(buffer)

    return map_batches(
        edges.select("a", "b"), process_partition, "node long, component long"
    )
