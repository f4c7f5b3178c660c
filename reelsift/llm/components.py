"""Distributed connected components.

Iterations alternate the large-star and small-star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelsift.llm.batches import as_numpy, rebatch_by_key
from reelsift.scaling.joins import join_lookup
from reelsift.scaling.sizes import fit_partitions_to_source
from reelsift.session import block_entries
from reelsift.storage.scratch import ScratchTable


class UnionFind:
    """Task-local union-find over zero-based indices. Each component's root is its lowest index."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def lowest(self, nodes: np.ndarray) -> np.ndarray:
        """Given the node id at each index, return the minimum node id in each index's component."""
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, self.roots, nodes)
        return min_nodes[self.roots]

    def edges(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return edges from each non-root node to the minimum node in its component.

        The result is independent of union order, so it is deterministic across task retries.
        """
        roots = self.lowest(nodes)
        return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def connected_components(
    input_edges: DataFrame, nodes: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component, given edges as two integer columns.

    Root nodes get no output row. Edges with a null endpoint, self-loops and duplicates are ignored. If the edges
    are not materialized yet, pass a materialized table of all ``nodes`` to estimate the graph size.
    """
    valid_edges = input_edges.toDF("a", "b").filter("a != b")
    edges = valid_edges.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    forest = _merge_parents(edges, input_edges if nodes is None else nodes)
    while True:
        endpoints = forest.frame.union(forest.frame.selectExpr("root", "bigint(NULL)"))
        node_stats = endpoints.groupBy("node").agg(
            F.min("root").alias("lower"), count("*").alias("mentions")
        )
        # A node has not converged if it has multiple parents, or both a parent and children.
        pending = node_stats.filter("lower IS NOT NULL AND mentions > 1")
        shortcuts = ScratchTable(
            fit_partitions_to_source(
                pending.selectExpr("node AS root", "lower"), forest.frame
            )
        )
        if shortcuts.frame.isEmpty():
            shortcuts.discard()
            return forest.frame
        with_shortcuts = join_lookup(forest.frame, shortcuts.frame, "root", "left")
        edges = with_shortcuts.selectExpr("node", "coalesce(lower, root) AS root")
        previous_forest = forest
        forest = _merge_parents(edges, forest.frame)
        previous_forest.discard()
        shortcuts.discard()


def _merge_parents(edges: DataFrame, source: DataFrame) -> ScratchTable:
    """Collapse task-local components into stars. Partitioning by the higher endpoint avoids skew from hub nodes."""
    rows_per_block = block_entries(edges.sparkSession) // 4

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "node", rows_per_block):
            nodes, endpoint_indices = np.unique(
                np.concatenate(as_numpy(*block.columns)), return_inverse=True
            )
            forest = UnionFind(len(nodes))
            forest.link(*np.split(endpoint_indices, 2))
            yield forest.edges(nodes)

    by_node = edges.repartition("node").sortWithinPartitions("node")
    return ScratchTable(
        fit_partitions_to_source(
            by_node.mapInArrow(to_stars, "node bigint, root bigint"), source
        )
    )
