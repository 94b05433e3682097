"""Shards whose rows stay where they are when shards are appended, by jump consistent hashing.

A key starts in shard 0. As shards are added one by one, it moves now and then, always into
the newest one. Where it moves next follows from the key and its present shard alone, so its
shard is found by jumping from move to move, with no table of shards to keep or to share.
With one more shard, a key moves with the same probability with which it lands in any shard.

Only expressions of Spark are used. Places in a shard are numbered by counting each shard's
rows in every partition of the input, so no task handles a whole shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescrub.llm.columns import let
from tablescrub.llm.storage import Workspace
from tablescrub.operators.keys import broadcast_if_small

#: Jumps that are worked out for every key; the few keys that jump more often take a second step.
USUAL_JUMPS = 24
ROWS_PER_FILE = 1_000_000


def jump(key: Column, shards: int) -> Column:
    """A struct of ``shard``, from 0 to ``shards - 1``, and ``next``, the shard the key moves to later.

    The key stays in ``shard`` until there are more than ``next`` shards.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def state(shard: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, shard), 33) + F.lit(1)
        later = F.floor((shard + F.lit(1)).cast("double") * F.lit(float(1 << 31)) / draw.cast("double"))
        return F.struct(shard.alias("shard"), later.cast("bigint").alias("next"))

    def follow(start: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start,
                           lambda at, _: F.when(at["next"] < shards, state(at["next"])).otherwise(at))

    usual = follow(state(F.lit(0).cast("bigint")), min(shards, USUAL_JUMPS))
    if shards <= USUAL_JUMPS:
        return usual
    return let(usual, lambda at: F.when(at["next"] < shards, follow(at, shards)).otherwise(at))


def assign_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """Each row's shard by its ``id_col``, its place there, and its shard once there is one more.

    Returns ``id_col``, ``shard``, ``slot`` (from 0, without gaps in each shard) and
    ``grown_shard``, then the columns named in ``carry``, one row per input row. Other columns
    are not read, so their names cannot clash.

    Rows that repeat an id share its shard, and so do all rows without an id. The order of rows
    in a shard is that of the input. An empty table gives an empty result.
    """
    home = jump(F.col("id"), shards)
    rows = docs.select(docs[id_col].alias("id"), F.struct(F.lit(0).alias("_"), *[docs[c] for c in carry]).alias("carried"))
    placed = Workspace(docs.sparkSession, "shards").keep(rows.select(
        "id", "carried", home.alias("home"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
        .select("id", "carried", F.col("home.shard").cast("int").alias("shard"), "home.next", "part", "place"), "placed")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    return placed.withColumn("within", within).join(broadcast_if_small(offsets), ["shard", "part"]).select(
        F.col("id").alias(id_col), "shard", (F.col("offset") + F.col("within")).alias("slot"),
        F.when(F.col("next") == shards, shards).otherwise(F.col("shard")).cast("int").alias("grown_shard"),
        *[F.col("carried")[c].alias(c) for c in carry])


def write_shards(docs: DataFrame, path: str, shards: int, *, id_col: str = "doc_id",
                 rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write all columns of ``docs`` as Parquet, with one folder for each shard under ``path``.

    Folders are named by a column ``shard``, or ``shard_`` where ``docs`` has that name already.
    A file holds about ``rows_per_file`` rows, more where several small shards share a task.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    whole = docs.select(docs[id_col], F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    rows = assign_shards(whole, shards, id_col=id_col, carry=["row"]).withColumn("file", F.floor(F.col("slot") / rows_per_file))
    rows.repartition("shard", "file").select(F.col("shard").alias(name), "row.*").write.partitionBy(name).parquet(path)
