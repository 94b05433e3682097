"""Mixing sources to target weights along a tree such as domain, language, source.

The token budget flows from the root to the leaves. Each node's children share its budget
by weight, and none gets more than its documents can supply in ``max_epochs`` passes. What a
short child leaves goes to its siblings; only when all of them are full does a share reach
the parent's siblings, because no node is ever given more than its leaves hold together.

Each leaf then supplies a prefix of an endless stream: its documents in a seeded random
order, in a new order in each epoch. The cut inside the last epoch is found from the token
sums of hash ranges, so only the documents of one narrow range per leaf are ever sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescrub.llm.columns import SPACED_WORD
from tablescrub.llm.storage import Workspace
from tablescrub.operators.keys import broadcast_if_small

RANGES = 512


def share_budget(leaves: DataFrame, budget: int, weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """``path, capacity, quota``: the tokens that each leaf should supply.

    ``leaves`` has ``path`` (an array of node names from the top, of one length) and
    ``capacity``. ``weights`` maps paths, of leaves and of inner nodes, to their weight
    among siblings; others weigh 1. What lies below a weight of 0 supplies nothing.
    """
    spark = leaves.sparkSession
    barred = F.lit(False)
    for node, weight in weights.items():
        if weight <= 0:
            barred = barred | (F.slice("path", 1, len(node)) == F.array(*map(F.lit, node)))
    leaves = leaves.withColumn("room", F.when(barred, 0).otherwise(F.col("capacity")))
    depth = leaves.select(F.size("path").alias("n")).limit(1).collect()
    given = spark.createDataFrame([(list(k), float(v)) for k, v in weights.items()], "node array<string>, weight double")
    shares = leaves.select(F.slice("path", 1, 0).alias("parent")).distinct().withColumn("share", F.lit(float(budget)))
    for level in range(1, (depth[0].n if depth else 0) + 1):
        nodes = (leaves.groupBy(F.slice("path", 1, level).alias("node")).agg(F.sum("room").cast("double").alias("capacity"))
                 .join(F.broadcast(given), "node", "left")
                 .withColumns({"weight": F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(0.0)),
                               "parent": F.slice("node", 1, level - 1)})
                 .join(shares, "parent"))
        # Filling up: the children that are short of their weight come first. Those before a
        # child are full, and it shares what they leave with those after it.
        siblings = Window.partitionBy("parent").orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
                                                        .otherwise(F.lit(float("inf"))), "node")
        filled = F.coalesce(F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        waiting = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumns({"filled": filled, "waiting": waiting})
        level_of = F.when(F.col("waiting") > 0, (F.col("share") - F.col("filled")) / F.col("waiting")).otherwise(F.lit(0.0))
        nodes = nodes.withColumn("level", level_of)
        # The first child that its share does not fill sets the level for all after it.
        first_open = F.min(F.when(F.col("capacity") > F.col("level") * F.col("weight"),
                                  F.struct(F.col("capacity") / F.greatest("weight", F.lit(1e-300)), "node", "level"))).over(
            Window.partitionBy("parent"))
        even = F.coalesce(first_open["level"], F.lit(float("inf")))
        given_out = F.when(F.col("weight") > 0, F.least("capacity", F.greatest(even, F.lit(0.0)) * F.col("weight"))).otherwise(0.0)
        shares = nodes.select(F.col("node").alias("parent"), given_out.alias("share"))
    return leaves.join(shares.withColumnRenamed("parent", "path"), "path").select(
        "path", "capacity", F.round("share").cast("bigint").alias("quota"))


def mix_sources(docs: DataFrame, *, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget_share: float,
                id_col: str = "doc_id", text_col: str = "text", max_epochs: int = 4, seed: int = 42) -> DataFrame:
    """Draw documents so that the tokens of each branch follow ``weights``.

    The budget is ``budget_share`` of all tokens; a token is a word without ASCII white
    space. Returns one row per draw: ``id_col``, ``epoch`` (0 for the first pass), ``path``
    and ``n_tokens``. A leaf's last document is drawn whole, so a leaf exceeds its quota by
    less than that document.

    Null in a level counts as the node ``(none)``. Texts without words are never drawn, nor
    are rows without an id. Rows that repeat an id are drawn one by one and tie; each row
    counts with its own tokens. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "mixture")
    path = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in levels])
    sized = work.keep(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), path.alias("path"),
        F.coalesce(F.regexp_count(text_col, F.lit(SPACED_WORD)), F.lit(0)).cast("bigint").alias("n_tokens"))
        .where("n_tokens > 0"), "sizes")
    leaves = work.keep(sized.groupBy("path").agg(F.sum("n_tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    quotas = share_budget(leaves.withColumn("capacity", F.col("tokens") * max_epochs), int(total * budget_share), weights)
    plan = work.keep(quotas.join(leaves, "path").select(
        "path", F.expr("quota div tokens").cast("int").alias("full"), F.expr("quota % tokens").alias("rest")), "plan")

    known = sized.join(broadcast_if_small(plan), "path")
    whole = known.where("full > 0").select("doc", F.explode(F.expr("sequence(0, full - 1)")).alias("epoch"), "path", "n_tokens")
    order = F.xxhash64("doc", "full", F.lit(seed))
    partial = known.where("rest > 0").withColumn("order", order).withColumn("range", F.pmod("order", F.lit(RANGES)))
    sums = partial.groupBy("path", "range").agg(F.sum("n_tokens").alias("in_range"), F.first("rest").alias("rest"))
    before = F.sum("in_range").over(Window.partitionBy("path").orderBy("range")) - F.col("in_range")
    edges = work.keep(sums.withColumn("before", before).where("before < rest AND before + in_range >= rest")
                      .select("path", F.col("range").alias("edge"), "before"), "edges")
    placed = partial.join(broadcast_if_small(edges), "path")
    inside = placed.where("range < edge")
    at = Window.partitionBy("path").orderBy("order", "doc", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    edge = (placed.where("range = edge").withColumn("before", F.col("before") + F.coalesce(F.sum("n_tokens").over(at), F.lit(0)))
            .where("before < rest"))
    columns = ["doc", F.col("full").alias("epoch"), "path", "n_tokens"]
    return whole.unionByName(inside.select(*columns)).unionByName(edge.select(*columns)).withColumnRenamed("doc", id_col)
