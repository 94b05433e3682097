"""Connected components of an undirected graph held as a DataFrame of edges.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
around its smallest node in O(log^2 n) rounds, each a couple of joins and
aggregates. Node ids may be any orderable type (a struct of coordinates works).
Each round's edges are checkpointed to the session's checkpoint folder, so a
lost executor costs one round, not the whole lineage. Only few edges are joined by
broadcast, so the driver's memory does not grow with the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.operators.keys import broadcast_if_small
from tablescrub.session import checkpoint_root

MAX_ROUNDS = 64


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    low = both.groupBy("src").agg(F.min("dst").alias("_mn"))
    low = low.withColumn("_m", F.least(F.col("src"), F.col("_mn"))).drop("_mn")
    return (both.join(broadcast_if_small(low, n_rows=2 * n_edges), "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct())


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"),
                            F.least("src", "dst").alias("dst")).where(F.col("src") != F.col("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("_m"))
    j = oriented.join(broadcast_if_small(low, n_rows=n_edges), "src")
    moved = j.where(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    self_edge = low.where(F.col("src") != F.col("_m")).select("src", F.col("_m").alias("dst"))
    return moved.unionByName(self_edge).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, *, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, component``: each node labelled with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the same type.
    """
    checkpoint_root(nodes.sparkSession)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    current = current.select(F.greatest("src", "dst").alias("src"),
                             F.least("src", "dst").alias("dst")).distinct().checkpoint(eager=True)
    n_edges = current.count()
    for _ in range(max_rounds):
        # A large star has an edge at most for each one it is made of.
        nxt = _small_star(_large_star(current, n_edges), n_edges).checkpoint(eager=True)
        # Both edge sets are distinct, so they differ exactly when an edge lacks a partner.
        diff = (nxt.withColumn("_in_next", F.lit(True))
                .join(current.withColumn("_in_current", F.lit(True)), ["src", "dst"], "full_outer")
                .where(F.col("_in_next").isNull() | F.col("_in_current").isNull()))
        changed = diff.limit(1).count() > 0
        current, n_edges = nxt, nxt.count()
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    root = broadcast_if_small(current.groupBy("src").agg(F.min("dst").alias("component")), n_rows=n_edges)
    distinct_nodes = nodes.select("node").distinct()
    return (distinct_nodes.join(root, distinct_nodes["node"] == root["src"], "left")
            .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component")))
