"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so no task collects a whole neighbourhood and the
edge count never grows. A chain of n nodes converges in O(log n) iterations rather than O(n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, when

from shelfcast.operators.joins import join_on_keys
from shelfcast.sources.scratch import ObservedTable, stage


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map every node to its root, the smallest node in its connected component.

    Both input and output contain distinct (``node``, ``parent``) rows with ``parent < node``. Roots
    have no row of their own in the output.
    """
    while True:
        edges = stage(edges, "edges")
        node_summary = ObservedTable(
            _summarize_neighbourhoods(edges), unsettled=count_if("unsettled")
        )
        min_neighbours = stage(node_summary.table, "nodes").select(
            col("node").alias("parent"), "lowest"
        )
        if not node_summary["unsettled"]:
            return edges
        large_star_edges = edges.join(min_neighbours, "parent").select(
            "node", col("lowest").alias("parent")
        )
        edges = _small_star(large_star_edges)


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum id among each node and its neighbours.

    A node is ``unsettled`` (not converged) unless it is the centre or a leaf of a star.
    """
    bidirectional_edges = edges.select("node", "parent").union(
        edges.select("parent", "node")
    )
    min_id = least("node", F.min("parent"))
    return bidirectional_edges.groupBy("node").agg(
        min_id.alias("lowest"),
        ((min_id < col("node")) & (count("*") > 1)).alias("unsettled"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    relinked_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return (
        join_on_keys(edges, min_parents, ["node"])
        .select(relinked_node.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )
