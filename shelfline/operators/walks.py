"""Pointer jumping over graphs in which every node has at most one successor."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.skew import salted_join
from shelfline.session import fixed_partitioning, rebind_to_session
from shelfline.workspace import materialize, materialize_iteration


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Find where the path from each node in ``edges (node, to)`` terminates.

    A path terminates at a target that is not in the ``node`` column, or before revisiting a node.
    Returns one row per ``node`` with the number of nodes ``visited``, the ``last`` node visited,
    and that node's target (``beyond``), which is null if the path ends in a cycle.

    Paths of n nodes take about log n joins, and paths that merge share intermediate results.
    """
    edges = materialize(edges)
    spark = edges.sparkSession
    edge_count = edges.count()
    with fixed_partitioning(edges, edge_count) as edges:
        pointers, cyclic_count = _run_pointer_jumping(edges, edge_count)
        acyclic_paths = pointers.filter("ended").selectExpr(
            "node", "visited", "last", "to AS beyond"
        )
        if not cyclic_count:
            return rebind_to_session(spark, acyclic_paths)
        cyclic_paths = materialize(
            _resolve_cycles(edges, pointers.filter("NOT ended"), edge_count)
        )
    return rebind_to_session(
        spark, acyclic_paths.unionByName(cyclic_paths, allowMissingColumns=True)
    )


def _run_pointer_jumping(edges: DataFrame, edge_count: int) -> tuple[DataFrame, int]:
    """Double each node's jump distance until its pointer leaves the graph or is in a cycle.

    Returns the pointers and the number of nodes whose path ends in a cycle. ``lowest`` is the
    smallest node visited, which converges to a cycle id for the nodes on a cycle.
    """
    pointers = edges.selectExpr(
        "node",
        "to",
        "1L AS visited",
        "node AS last",
        "node AS lowest",
        "false AS ended",
    )
    columns = pointers.columns
    previous_counts = None
    for iteration in count(1):
        successors = pointers.select(
            F.col("node").alias("to"), F.struct(*columns[1:]).alias("ahead")
        )
        advanced = salted_join(
            pointers.filter("NOT ended"), successors, ["to"], "left", edge_count
        ).selectExpr(
            "node",
            "coalesce(ahead.to, to) AS to",
            "visited + coalesce(ahead.visited, 0) AS visited",
            "coalesce(ahead.last, last) AS last",
            "least(ahead.lowest, lowest) AS lowest",
            "coalesce(ahead.ended, true) AS ended",
            "ahead.lowest < lowest AS lowered",
        )
        finished = pointers.filter("ended").select(
            *columns, F.lit(False).alias("lowered")
        )
        pointers = materialize_iteration(advanced.unionByName(finished), iteration)
        active_count, target_count, relabeled_count = (
            pointers.filter("NOT ended")
            .selectExpr("count(*)", "count(DISTINCT to)", "count_if(lowered)")
            .first()
        )
        # The set of pointer targets shrinks until it contains exactly the nodes on cycles.
        if not active_count or (
            (active_count, target_count) == previous_counts and not relabeled_count
        ):
            return pointers, active_count
        previous_counts = (active_count, target_count)


def _resolve_cycles(
    edges: DataFrame, cyclic_pointers: DataFrame, edge_count: int
) -> DataFrame:
    """Compute each cyclic path's last node and length (distance to the cycle plus cycle length)."""
    cycle_flags = cyclic_pointers.selectExpr("to AS node", "true AS on_loop").distinct()
    nodes = materialize(
        cyclic_pointers.select("node", "lowest")
        .join(edges, "node")
        .join(cycle_flags, "node", "left")
    )
    cycle_nodes = nodes.filter("on_loop")
    cycle_lengths = cycle_nodes.groupBy("lowest").agg(F.count("*").alias("loop_length"))
    # A path that enters a cycle at `to` ends at that node's predecessor in the cycle.
    entry_points = salted_join(
        cycle_nodes, cycle_lengths, ["lowest"], left_rows=edge_count
    ).selectExpr("to", "node AS last", "loop_length")
    tail_paths, _ = _run_pointer_jumping(
        nodes.filter("on_loop IS NULL").select("node", "to"), edge_count
    )
    paths_to_cycle = tail_paths.select("node", "to", "visited").unionByName(
        cycle_nodes.selectExpr("node", "node AS to", "0L AS visited")
    )
    return salted_join(
        paths_to_cycle, entry_points, ["to"], left_rows=edge_count
    ).selectExpr("node", "visited + loop_length AS visited", "last")
