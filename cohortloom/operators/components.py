"""Distributed connected components for graphs too large and skewed for a single task."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.skew import salted_join
from cohortloom.sources.workspace import materialize

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` in the two-column `edges` with its `component`, identified by one member.

    Each task contracts its edges into local components, each identified by a root. A node with
    several roots links them, and these links form a smaller graph that is solved the same way.
    Roots are chosen pseudorandomly, so even a path graph loses a third of its nodes per level: the
    levels shrink geometrically and their number is logarithmic in the path length. Each node is
    emitted once per edge block, so high-degree nodes cannot skew a shuffle. Every level is
    checkpointed.
    """
    root = F.col("root")
    min_root = F.min(root).over(Window.partitionBy("node")).alias("leader")
    levels = []
    while not levels or not edges.isEmpty():
        node_roots = materialize(_local_roots(edges, len(levels), edges_in_memory))
        levels.append(node_roots.groupBy("node").agg(F.min(root).alias("component")))
        edges = materialize(
            node_roots.select(root, min_root).filter(root != F.col("leader"))
        )

    components = levels.pop()
    for level in reversed(levels):
        relabelled = salted_join(
            level, components.toDF("component", "merged"), "component", "left"
        )
        component = F.coalesce("merged", "component").alias("component")
        components = materialize(relabelled.select("node", component))
    return components


def _local_roots(edges: DataFrame, level: int, edges_in_memory: int) -> DataFrame:
    """Return each `node` with its local component's `root`, once per edge block containing it."""

    def contract_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_edge_blocks(batches, edges_in_memory):
            yield _find_component_roots(block, level)

    pairs = edges.toDF("node", "root")
    return pairs.mapInPandas(contract_partition, pairs.schema)


def _iter_edge_blocks(
    batches: Iterable[pd.DataFrame], size: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), size):
            buffer.append(batch.iloc[start : start + size].to_numpy())
            if sum(map(len, buffer)) >= size:
                yield np.concatenate(buffer)
                buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _find_component_roots(block: np.ndarray, seed: int) -> pd.DataFrame:
    """Find each node's root by union-find, linking to the lowest neighbour and compressing paths."""
    endpoint_ids, nodes = pd.factorize(block.ravel())
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    nodes = nodes[hash_order]
    pairs = np.argsort(hash_order)[endpoint_ids].reshape(-1, 2)

    parent = np.arange(len(nodes))
    while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
        np.minimum.at(parent, pairs.max(axis=1), pairs.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        pairs = parent[pairs]
    return pd.DataFrame({"node": nodes, "root": nodes[parent]})
