"""Chat transcripts for training, without logged snapshots of longer conversations.

Chat systems often log the whole conversation at each turn, so most logged conversations
are beginnings of others. A running hash identifies the first k turns of each conversation.
One whose last hash is an inner hash of another is dropped by an anti-join, and of equal
conversations the one with the smallest id stays. Only what remains is put together as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescrub.llm.storage import Workspace


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv, length, prefix, turns``: one row per turn, with a hash of all turns up to it.

    ``turns`` has ``conv``, ``turn``, ``role`` and ``text``. Hashes of numbered turns are
    combined by exclusive or, in two independent halves.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    numbered = turns.withColumn("length", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    content = ["length", F.coalesce("role", F.lit("")), F.col("text").isNull(), F.coalesce("text", F.lit(""))]
    halves = [F.bit_xor(F.xxhash64(F.lit(seed), *content)).over(so_far) for seed in (1, 2)]
    return numbered.select("conv", "length", F.struct(halves[0].alias("a"), halves[1].alias("b")).alias("prefix"),
                           F.count("*").over(Window.partitionBy("conv")).alias("turns"))


def collapse_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                           text_col: str = "text") -> DataFrame:
    """Render each conversation that no longer one begins with.

    Returns ``id_col``, ``n_turns``, ``n_copies`` (conversations with exactly these turns) and
    ``chat``: each turn as ``<|role|>``, a line break and its text, one after the other.

    Turns are put in order by number, then role, then text; exact repeats of a turn count
    once. A null role or text is rendered as empty. Turns without a conversation id are left
    out, as they cannot be put together. An empty table gives an empty result. A conversation
    becomes one value, so it must fit into one.
    """
    work = Workspace(turns.sparkSession, "chat")
    source = work.keep(turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
        .distinct(), "turns")
    prefixes = work.keep(prefix_hashes(source), "prefixes")
    whole = prefixes.where("length = turns").groupBy("length", "prefix").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_copies"))
    inner = prefixes.where("length < turns").select("length", "prefix").distinct()
    kept = work.keep(whole.join(inner, ["length", "prefix"], "left_anti").select("conv", "n_copies"), "kept")
    said = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")))
    by_place = F.struct("turn", "role", "text", said.alias("said"))
    return (source.join(kept, "conv").groupBy("conv").agg(
        F.count("*").alias("n_turns"), F.first("n_copies").alias("n_copies"), F.sort_array(F.collect_list(by_place)).alias("all"))
        .select(F.col("conv").alias(id_col), "n_turns", "n_copies", F.array_join(F.col("all.said"), "\n").alias("chat")))
