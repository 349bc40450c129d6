"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never increases, and a chain of n nodes converges in about log n iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.skew import salted_join, with_group_aggregates
from shelfline.session import fixed_partitioning, rebind_to_session
from shelfline.workspace import materialize, materialize_iteration


def build_edges_by_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with the same key.

    Each node connects to the minimum node for its key, producing n edges instead of n^2 pairs.
    """
    members = with_group_aggregates(
        df.select(node_col, key_col).distinct(), [key_col], F.min(node_col).alias("b")
    )
    return members.select(F.col(node_col).alias("a"), "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in undirected ``edges (a, b)`` to the minimum node in its ``component``.

    The minimum node has no output row, so callers should left join and coalesce to the node ID.
    """
    parent_edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    parent_edges = materialize(parent_edges.filter("node != parent").distinct())
    edge_count = parent_edges.count()
    with fixed_partitioning(parent_edges, edge_count) as parent_edges:
        for iteration in count(1):
            if _has_converged(parent_edges):
                return rebind_to_session(
                    edges.sparkSession, parent_edges.toDF("node", "component")
                )
            updated_edges = _small_star(
                _large_star(parent_edges, edge_count), edge_count
            )
            parent_edges = materialize_iteration(updated_edges.distinct(), iteration)


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    joined = salted_join(edges, min_parents, ["parent"], "left", edge_count)
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = salted_join(edges, min_parents, ["node"], "inner", edge_count)
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, upward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("upward").alias("parents"), F.count("*").alias("ends")
    )
    return degrees.filter("parents > 0 AND ends > 1").isEmpty()
