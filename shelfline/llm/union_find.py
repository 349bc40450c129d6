"""Distributed union-find over edges between 64-bit node IDs.

Each iteration partitions the edges into bounded-size blocks and runs union-find on each in memory.
A join then applies path compression across blocks. The edge count never increases, and a chain
of n nodes converges in about log n iterations.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.documents import Batches
from shelfline.operators.skew import lookup_join
from shelfline.workspace import materialize_with_stats

LINK_SCHEMA = "node long, parent long"
LINKS_PER_BLOCK = 500_000


def union_find(links: DataFrame, block_links: int = LINKS_PER_BLOCK) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its root, returned as ``parent``.

    The root is the minimum node in its component and has no output row. Edges are partitioned
    by their larger endpoint, which spreads a root's incoming edges across blocks to avoid skew.
    """
    # Run union-find map-side to reduce each node to one parent edge per batch before shuffling.
    forest = materialize_with_stats(links.mapInArrow(_union_find_batches, LINK_SCHEMA))
    num_blocks = math.ceil(forest.count() / block_links)
    while num_blocks:
        partitioned = forest.withColumn(
            "block", F.pmod(F.xxhash64("node"), F.lit(num_blocks))
        )
        forest = materialize_with_stats(
            partitioned.groupBy("block").applyInArrow(_union_find_block, LINK_SCHEMA)
        )
        unresolved = materialize_with_stats(_find_unresolved_nodes(forest))
        if unresolved.isEmpty():
            break
        compressed = lookup_join(forest, unresolved, ["parent"], "left")
        forest = compressed.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
    return forest


def with_roots(df: DataFrame, node_col: str, forest: DataFrame) -> DataFrame:
    """Add a ``root`` column by looking up ``node_col`` in the output of ``union_find``."""
    joined = lookup_join(df, forest.toDF(node_col, "root"), [node_col], "left")
    return joined.withColumn("root", F.coalesce("root", node_col))


def with_component_min(
    df: DataFrame, node_col: str, order_col: str, forest: DataFrame
) -> DataFrame:
    """Add a ``first`` column with the minimum ``order_col`` value in each row's component."""
    rooted = with_roots(df, node_col, forest)
    components = rooted.groupBy("root").agg(
        F.min(order_col).alias("first"), F.count("*").alias("size")
    )
    non_singletons = materialize_with_stats(components.filter("size > 1").drop("size"))
    joined = lookup_join(rooted, non_singletons, ["root"], "left")
    return joined.withColumn("first", F.coalesce("first", order_col)).drop("root")


def local_union_find(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Run union-find in memory, mapping each non-root node to its component's minimum node."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = nodes != nodes[roots]
    return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})


def _union_find_block(links: pa.Table) -> pa.Table:
    return local_union_find(links["node"].to_numpy(), links["parent"].to_numpy())


def _union_find_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from local_union_find(
            batch[0].to_numpy(), batch[1].to_numpy()
        ).to_batches()


def _find_unresolved_nodes(forest: DataFrame) -> DataFrame:
    """Return the minimum parent of each non-root node that has a child or multiple parents."""
    endpoints = forest.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (parent, above)"
    )
    degrees = endpoints.groupBy("parent").agg(
        F.min("above").alias("grandparent"), F.count("*").alias("degree")
    )
    return degrees.filter("grandparent IS NOT NULL AND degree > 1").drop("degree")
