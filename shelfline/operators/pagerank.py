"""PageRank by power iteration (Page et al., 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import fixed_partitioning, rebind_to_session
from shelfline.workspace import materialize


def page_rank(
    nodes: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``id`` in ``nodes (id, targets)``. Scores sum to 1.

    ``targets`` is the array of ids that a node links to. The score of a dangling node (one
    with no outgoing links) is distributed evenly across all nodes.

    The adjacency list is partitioned once and reused, so each iteration shuffles only the score
    contributions. These are aggregated map-side, so a high in-degree does not cause skew.
    """
    node_count, link_count = nodes.selectExpr(
        "count(*)", "sum(1 + size(targets))"
    ).first()
    if not node_count:
        return nodes.select("id", F.lit(0.0).alias("score"))
    with fixed_partitioning(nodes.select("id", "targets"), link_count) as links:
        links = materialize(links.repartition("id").sortWithinPartitions("id"))
        scores = links.withColumn("score", F.lit(1 / node_count))
        for _ in range(iterations):
            contributions = materialize(
                scores.filter("size(targets) > 0")
                .selectExpr("targets", "score / size(targets) AS share")
                .select(F.explode("targets").alias("id"), "share")
                .groupBy("id")
                .agg((F.sum("share") * damping).alias("received"))
            )
            # Distribute the remaining mass (teleportation and dangling nodes) evenly.
            remaining_mass = contributions.selectExpr(
                "1 - coalesce(sum(received), 0)"
            ).scalar()
            scores = links.join(contributions, "id", "left").withColumn(
                "score", F.zeroifnull("received") + remaining_mass / node_count
            )
        return rebind_to_session(
            nodes.sparkSession, materialize(scores.select("id", "score"))
        )
