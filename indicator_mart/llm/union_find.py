"""Connected components via union-find within each partition, followed by a distributed merge."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from indicator_mart.operators.components import connected_components

EDGES_PER_FOREST = 1 << 20


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edges`` and its ``component`` (lowest connected id).

    Each task reduces bounded chunks of edges to union-find trees. Trees that share a node across
    chunks are then merged by shuffles, so no process needs to hold a whole component in memory.
    """
    return connected_components(
        edges.mapInArrow(_build_forests, "node long, root long")
    )


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Find each node's lowest connected node by alternating root hooking and path compression."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_FOREST:
            yield _build_forest(chunk)
            chunk = []
    if chunk:
        yield _build_forest(chunk)


def _build_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints.astype(np.int64), return_inverse=True)
    roots = find_roots(len(nodes), *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
