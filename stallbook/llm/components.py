"""Connected components of a document graph."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallbook.llm.tasks import ship_package_to_workers
from stallbook.operators.graphs import component_roots

# Number of edges each task contracts in memory, at about 100 bytes per edge.
LINKS_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its component's root (the smallest node) as `parent`.

    `edges` is a materialized DataFrame with the same two columns. Each task first contracts its
    bounded partition into star graphs, which shortens the paths the distributed passes must traverse.
    """
    ship_package_to_workers(edges.sparkSession)
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    return component_roots(
        edges.repartition(num_partitions).mapInArrow(
            _to_star_edges, "node long, parent long"
        )
    )


def _to_star_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    is_child = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})
