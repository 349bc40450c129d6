"""Block-centric shortest path distances in a directed graph.

A standard breadth-first search needs one Spark job per level, and a paginated catalog is
thousands of levels deep. Instead, edges are range-partitioned by source node into bounded-size
blocks. Each task traverses a whole block, so only cross-block edges require another job
(Yan et al., "Blogel", 2014). Edges and search state are stored by block, so each step reads
only the active blocks and writes only its updates.
"""

import heapq
import math
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.operators.skew import lookup_join
from shelfline.schemas import BOOLEAN, INT, TEXT, schema_of
from shelfline.sources.tables import (
    rebalance_for_write,
    read_parquet,
    store,
    write_parquet,
)
from shelfline.workspace import materialize, new_scratch_path

EDGES_PER_BLOCK = 250_000

# A candidate distance to a node. ``pending`` means the node's own block has yet to expand it.
SEARCH_STATE_SCHEMA = schema_of(node=TEXT, depth=INT, pending=BOOLEAN, block=INT)


def shortest_distances(
    edges: DataFrame, start_nodes: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes (node)`` via ``edges (node, to)``.

    Node IDs are strings. ``depth`` is the minimum hop count from any start node and is unbounded.
    """
    spark, edges = edges.sparkSession, materialize(edges)
    # Range partitioning by source node colocates a site's pages but can still split a large site.
    partitioned = edges.repartitionByRange(edges.count() // edges_per_block + 1, "node")
    edges = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    node_blocks = materialize(edges.groupBy("node").agg(F.min("block").alias("block")))
    routed_edges = lookup_join(
        edges, node_blocks.toDF("to", "to_block"), ["to"], "left"
    )
    edges = store(rebalance_for_write(routed_edges, "block"), None, "block")

    state_path = new_scratch_path(spark, "findings")
    updates = start_nodes.distinct().join(node_blocks, "node", "left")
    updates = updates.selectExpr("node", "0 AS depth", "true AS pending", "block")
    for step in count():
        # Sort by block so scans can use Parquet statistics to skip inactive blocks.
        write_parquet(
            updates.sortWithinPartitions("block"), f"{state_path}/step={step}"
        )
        frontier = read_parquet(
            spark, f"{state_path}/step={step}", SEARCH_STATE_SCHEMA
        ).where("pending")
        active_blocks = frontier.agg(F.collect_set("block")).first()[0]
        state = read_parquet(spark, state_path, SEARCH_STATE_SCHEMA)
        if not active_blocks:
            return state.groupBy("node").agg(F.min("depth").alias("depth"))
        is_active = F.col("block").isin(active_blocks)
        grouped_state, grouped_edges = (
            df.where(is_active).groupBy("block") for df in (state, edges)
        )
        updates = grouped_state.cogroup(grouped_edges).applyInArrow(
            _search_block, SEARCH_STATE_SCHEMA
        )


def _search_block(known: pa.Table, edges: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from a block's pending nodes and return only improved distances."""
    block = known["block"][0].as_py()
    successors, node_blocks = defaultdict(list), {}
    for node, dst, owner_block in zip(
        *(edges[name].to_pylist() for name in ("node", "to", "to_block"))
    ):
        successors[node].append(dst)
        node_blocks[dst] = owner_block
    distances = defaultdict(lambda: math.inf)
    queue = []
    updates = []
    for node, depth, pending in zip(
        *(known[name].to_pylist() for name in SEARCH_STATE_SCHEMA.names[:3])
    ):
        if pending:
            heapq.heappush(queue, (depth, node))
        else:
            distances[node] = min(distances[node], depth)
    while queue:
        depth, node = heapq.heappop(queue)
        if depth < distances[node]:
            distances[node], owner_block = depth, node_blocks.get(node, block)
            updates.append(
                {
                    "node": node,
                    "depth": depth,
                    "pending": owner_block != block,
                    "block": owner_block,
                }
            )
            for dst in successors.get(node, ()):
                if depth + 1 < distances[dst]:
                    heapq.heappush(queue, (depth + 1, dst))
    return pa.Table.from_pylist(updates, to_arrow_schema(SEARCH_STATE_SCHEMA))
