"""Distributed connected components for large graphs that may contain giant components.

Nodes are hash-partitioned. In each iteration, a partition runs union-find on the edges incident to
its nodes and replaces them with two-level trees: a node points to its component's minimum node in
the same partition, and only that node points to the root. This avoids skew: no node collects a
whole component, so even one with a third of all nodes is spread evenly across partitions.
See Kim, Han and Park, "UniCon: A unified star-operation to efficiently find connected components
on a cluster of commodity hardware" (2022).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, bool_or, explode

from bitsieve.llm.batches import rebatch_by_size
from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.skew import shuffle_partitions

_EDGES_PER_PARTITION = 2**18
_EDGE_BYTES = 16
_FAN_IN = 4
# 2**64 divided by the golden ratio, the multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FOREST_SCHEMA = "node long, parent long, root long, node_part long, parent_part long"
_ITERATION_SCHEMA = f"{_FOREST_SCHEMA}, own boolean, changed boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows, where ``root`` is the minimum node id in the component.

    ``edges`` has two columns of 64-bit node ids and may contain duplicates, self-loops and edges in
    either direction. Root nodes get no row of their own.
    """
    pairs = checkpoint(edges.toDF("node", "parent"))
    num_partitions = max(
        shuffle_partitions(edges.sparkSession),
        math.ceil(pairs.count() / _EDGES_PER_PARTITION),
    )

    # Each task sees different members of a large component. Deeper trees avoid the skew of all
    # tasks pointing to the same root at once.
    tier_sizes = [
        _FAN_IN**level
        for level in range(int(math.log(num_partitions, _FAN_IN)), -1, -1)
    ]

    def build_local_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, _EDGES_PER_PARTITION * _EDGE_BYTES):
            yield pa.record_batch(
                _build_spanning_forest(
                    *_edge_endpoints(block), num_partitions, tier_sizes
                )
            )

    def merge_partition(
        key: tuple[pa.Scalar, ...], incident_edges: pa.Table
    ) -> pa.Table:
        nodes, parents = _edge_endpoints(incident_edges)
        forest = _build_spanning_forest(nodes, parents, num_partitions, [1])
        node_idx = np.searchsorted(forest["node"], nodes)
        changed = np.full(
            len(forest["node"]), (forest["parent"][node_idx] != parents).any()
        )
        return pa.table(
            forest | {"own": forest["node_part"] == key[0].as_py(), "changed": changed}
        )

    forest = pairs.mapInArrow(build_local_forests, _FOREST_SCHEMA)
    partition_col = explode(array_distinct(array("node_part", "parent_part"))).alias(
        "part"
    )
    while True:
        grouped_edges = (
            forest.select(partition_col, "node", "parent").distinct().groupBy("part")
        )
        forest = checkpoint(
            grouped_edges.applyInArrow(merge_partition, _ITERATION_SCHEMA)
        )
        if not forest.agg(bool_or("changed")).first()[0]:
            return forest.where("own").select("node", "root")


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of in-memory edges and each one's component minimum."""
    nodes, endpoint_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots, (u, v) = np.arange(len(nodes)), endpoint_idx.reshape(2, -1)
    while (unmerged := u != v).any():
        u, v = u[unmerged], v[unmerged]
        np.minimum.at(roots, np.maximum(u, v), np.minimum(u, v))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        u, v = roots[u], roots[v]
    return nodes, nodes[roots]


def _edge_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return edges["node"].to_numpy(), edges["parent"].to_numpy()


def _build_spanning_forest(
    src: np.ndarray, dst: np.ndarray, num_partitions: int, tier_sizes: Sequence[int]
) -> dict[str, np.ndarray]:
    """Build a forest with the same components: one edge per non-root node, sorted by node.

    ``tier_sizes`` are decreasing sizes of groups of adjacent partitions. A node points to its
    component's minimum node in the smallest such group where it is not itself the minimum.
    """
    nodes, roots = find_local_roots(src, dst)
    partition_ids = _hash_partition_ids(nodes, num_partitions)
    component = np.searchsorted(nodes, roots)
    parents = roots
    for tier_size in tier_sizes:
        group_keys = component * num_partitions + partition_ids // tier_size
        _, first_idx, group_idx = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        group_roots = nodes[first_idx][group_idx]
        parents = np.where(nodes == group_roots, parents, group_roots)
    forest = {
        "node": nodes,
        "parent": parents,
        "root": roots,
        "node_part": partition_ids,
        "parent_part": _hash_partition_ids(parents, num_partitions),
    }
    return {name: values[nodes != roots] for name, values in forest.items()}


def _hash_partition_ids(nodes: np.ndarray, num_partitions: int) -> np.ndarray:
    return (nodes.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)).astype(
        np.int64
    ) % num_partitions
