import math
import random

from pyspark.sql import functions as F
from tablescrub.operators.graph import connected_components
from tablescrub.operators.keys import BROADCAST_MAX_ROWS


def test_components_of_a_large_graph_are_never_broadcast(spark):
    """Threes of neighbouring numbers; there are more edges than may be sent to every executor."""
    nodes = spark.range(2 * BROADCAST_MAX_ROWS).select(F.col("id").alias("node"))
    edges = nodes.where("node % 3 > 0").selectExpr("node AS src", "node - 1 AS dst")
    found = connected_components(nodes, edges)
    rows = found.collect()
    assert len(rows) == 2 * BROADCAST_MAX_ROWS and all(r.component == r.node - r.node % 3 for r in rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
