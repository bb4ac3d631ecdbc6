"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min
aggregation with map-side combine followed by a join that Spark can split, so no single task has to
hold all of a node's neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callsheet.functions.frames import lookup_join, project, summarize, explode_rows
from callsheet.llm.arrays import coalesce_batches
from callsheet.llm.frames import Batches, map_batches, stored

LINK_SCHEMA = "node long, root long"

# Number of edges contracted at a time within a task. Local contraction saves whole iterations.
LOCAL_LINKS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    The input has the same two columns, both non-null. Edges may be duplicated and may point in
    either direction.
    """
    while True:
        edges = stored(map_batches(edges, _contract_edges, LINK_SCHEMA).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges)).distinct()


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets joined by each edge (union-find). A set's label is its smallest index."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        if not is_unmerged.any():
            return labels
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def _contract_edges(batches: Batches) -> Batches:
    """Yield an edge from each node to its smallest locally reachable node, preserving components."""
    for table in coalesce_batches(batches, LOCAL_LINKS):
        endpoints = np.concatenate([table["node"].to_numpy(), table["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[union_labels(np.arange(len(nodes)), *np.split(node_indices, 2))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = summarize(edges, "node", lowest="min(root)").withColumnRenamed(
        "node", "root"
    )
    return project(
        lookup_join(edges, min_neighbours, "root"),
        "node",
        root="coalesce(lowest, root)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = summarize(edges, "node", lowest="min(root)")
    joined_df = lookup_join(edges, min_neighbours, "node")
    return project(joined_df, node="if(root = lowest, node, root)", root="lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = explode_rows(
        edges, rows=[{"id": "node", "down": "true"}, {"id": "root", "down": "false"}]
    )
    return (
        summarize(endpoints, "id", tangled="any(down) and count(*) > 1")
        .filter("tangled")
        .isEmpty()
    )
