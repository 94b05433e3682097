"""The tree of shared beginnings of conversations, for reusing what they have in common.

A node stands for a sequence of first turns and is named by a 128-bit digest of them. Most
nodes belong to a single conversation, and grouping them would shuffle the whole log. So a
count-min sketch of all digests comes first. It never counts too low: where it says one, the
node belongs to this conversation alone, and its row is finished where it is. Only nodes that
may be shared are shuffled and grouped exactly.

A conversation owns the nodes of which it is the smallest member, always the end of its path.
What lies under a node can therefore be summed over the node's members: each one adds the
leaf it owns, and the words between the node and the first node it owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescrub.llm.columns import SPACED_WORD
from tablescrub.llm.storage import Workspace

#: Rows of counters in the sketch, and their length as a power of two: at least, at most.
SKETCH_ROWS = 3
SKETCH_BITS = (16, 25)
_BLOCK_BITS = 16

NODE = "struct<a:bigint,b:bigint>"
#: The name of the root; of all other nodes, both halves are hashes.
ROOT = (0, 0)


class Trie(NamedTuple):
    """``nodes``, one row each, and ``ends``: at which ``node`` each conversation (``conv``) ends."""

    nodes: DataFrame
    ends: DataFrame


def _root() -> Column:
    return F.struct(*[F.lit(half).alias(name) for half, name in zip(ROOT, "ab", strict=True)]).cast(NODE)


def _paths(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv, depth, node, parent, before, words, last``."""
    order = Window.partitionBy("conv").orderBy("turn", "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mixed = [F.xxhash64(F.lit(seed), "depth", "x", "y") for seed in (1, 2)]
    digest = F.struct(*[F.bit_xor(half).over(so_far).alias(name) for half, name in zip(mixed, "ab", strict=True)])
    return (turns.withColumn("depth", F.row_number().over(order))
            .withColumns({"node": digest, "total": F.sum("words").over(so_far), "later": F.lead("depth").over(order)})
            .select("conv", "depth", "node", F.coalesce(F.lag("node").over(order), _root()).alias("parent"),
                    (F.col("total") - F.col("words")).alias("before"), "words", F.col("later").isNull().alias("last")))


def _cells(nodes: pa.StructArray, bits: int) -> Iterator[np.ndarray]:
    """For each row of counters, the counter of every node."""
    a, b = (nodes.field(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1))
    for row in range(SKETCH_ROWS):
        yield ((a + np.uint64(row) * (b | np.uint64(1))) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)


def _count_cells(bits: int):
    """Per task, which counters were met once or more, and which twice or more, as bit fields."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = (np.zeros(SKETCH_ROWS << bits, bool) for _ in range(2))
        for batch in batches:
            for cells in _cells(batch.column("node"), bits):
                met, times = np.unique(cells, return_counts=True)
                twice[met] |= once[met] | (times > 1)
                once[met] = True
        blocks = [np.packbits(field.reshape(-1, 1 << _BLOCK_BITS), axis=1) for field in (once, twice)]
        for i in np.flatnonzero(blocks[0].any(axis=1)).tolist():
            yield pa.record_batch({"block": pa.array([i], pa.int32()), "once": pa.array([blocks[0][i].tobytes()]),
                                   "twice": pa.array([blocks[1][i].tobytes()])})
    return run


def _add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the tasks' counters of each block; blocks come in order. Only ``twice`` is returned."""
    def row(block: int, twice: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"block": pa.array([block], pa.int32()), "twice": pa.array([twice.tobytes()])})

    current = None
    for batch in batches:
        for part in batch.to_pylist():
            once, twice = (np.frombuffer(part[name], np.uint8) for name in ("once", "twice"))
            if current is not None and current[0] == part["block"]:
                current = (current[0], current[1] | once, current[2] | twice | (current[1] & once))
                continue
            if current is not None:
                yield row(current[0], current[2])
            current = (part["block"], once, twice)
    if current is not None:
        yield row(current[0], current[2])


def _screen(paths: DataFrame, bits: int) -> DataFrame:
    """``paths`` with ``alone`` and ``parent_alone``: whether the sketch proves one member only."""
    counted = paths.select("node").mapInArrow(_count_cells(bits), "block int, once binary, twice binary")
    merged = counted.repartition("block").sortWithinPartitions("block").mapInArrow(_add_counters, "block int, twice binary")
    field = np.zeros((SKETCH_ROWS << bits) >> 3, np.uint8)
    width = 1 << (_BLOCK_BITS - 3)
    for part in merged.collect():
        field[part.block * width:(part.block + 1) * width] = np.frombuffer(part.twice, np.uint8)
    shared = paths.sparkSession.sparkContext.broadcast(field)

    def alone(nodes: pa.StructArray) -> pa.Array:
        proven = np.zeros(len(nodes), bool)
        for cells in _cells(nodes, bits):
            proven |= (shared.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 0
        return pa.array(proven)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = np.asarray(batch.column("depth")) == 1
            parent_alone = alone(batch.column("parent")).to_numpy(zero_copy_only=False) & ~top
            yield pa.RecordBatch.from_arrays([*batch.columns, alone(batch.column("node")), pa.array(parent_alone)],
                                             [*batch.schema.names, "alone", "parent_alone"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in paths.schema)
    return paths.mapInArrow(run, f"{types}, alone boolean, parent_alone boolean")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> Trie:
    """All distinct beginnings of the conversations in ``turns``, as a tree.

    ``nodes`` has ``node`` (a digest), ``depth`` (turns), ``conv`` and ``n_convs`` (the smallest
    and the number of conversations that begin so), ``parent`` and ``parent_conv`` (its smallest
    conversation; null for the root), ``n_children``, ``n_leaves`` (nodes without children from
    here on), ``saved_tokens`` (words that need no second reading if each node from here on is read
    once), ``n_ends`` and ``first_end`` (conversations that end here). ``conversations`` may list
    ids in ``id_col``; those without any turn belong to the root only.

    Turns are put in order by number, null first, then by a hash of role and text; repeated rows
    are turns of their own. A null role or text counts as empty. Turns without a conversation id
    are left out. No conversations give no nodes. Other columns are not read.
    """
    work = Workspace(turns.sparkSession, "trie")
    content = [F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col)]
    source = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.xxhash64(F.lit(1), *content).alias("x"),
        F.xxhash64(F.lit(2), *content).alias("y"), F.regexp_count(content[1], F.lit(SPACED_WORD)).cast("bigint").alias("words"))
    paths = work.keep(_paths(source), "paths")
    bits = min(max((4 * paths.count()).bit_length(), SKETCH_BITS[0]), SKETCH_BITS[1])
    screened = work.keep(_screen(paths, bits), "screened")

    maybe_shared = screened.where("NOT alone")
    grouped = work.keep(maybe_shared.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"),
        F.first("before").alias("before"), F.count_if("last").alias("n_ends"), F.min(F.when(F.col("last"), F.col("conv"))).alias("first_end"),
        F.first("parent_alone").alias("parent_alone")), "grouped")
    # Nodes of one conversation, and among them the first one below a node that may be shared.
    tails = screened.where("alone")
    branches = tails.where("NOT parent_alone")
    children = grouped.select("parent").unionByName(branches.select("parent")).groupBy("parent").agg(F.count("*").alias("n_children"))
    shared = work.keep(grouped.join(children.withColumnRenamed("parent", "node"), "node", "left")
                       .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "shared")

    # What each conversation adds to the nodes above those it owns.
    owned = (shared.select("conv", "before", (F.col("n_children") == 0).cast("int").alias("leaf"))
             .unionByName(branches.select("conv", "before", F.lit(1).alias("leaf"))).groupBy("conv")
             .agg(F.min("before").alias("read_before"), F.max("leaf").alias("leaf")))
    ends = paths.where("last").select("conv", "node", (F.col("before") + F.col("words")).alias("total"))
    added = work.keep(ends.select("conv", "total").join(owned, "conv", "left").select(
        "conv", F.coalesce("read_before", "total").alias("read_before"), F.coalesce("leaf", F.lit(0)).alias("leaf")), "added")
    below = maybe_shared.select("conv", "node", "before").join(added, "conv").groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("read_before") - F.col("before"), F.lit(0))).alias("saved_tokens"))

    whole = shared.join(below, "node").select(
        "node", "depth", "conv", "n_convs", "parent", "n_children", "n_leaves", "saved_tokens", "n_ends", "first_end", "parent_alone")
    one = lambda flag: F.col(flag).cast("bigint")
    single = [F.lit(1).cast("bigint").alias("n_convs"), "parent", (1 - one("last")).alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"),
              F.lit(0).cast("bigint").alias("saved_tokens"), one("last").alias("n_ends"), F.when(F.col("last"), F.col("conv")).alias("first_end")]
    owners = shared.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    inner = tails.where("parent_alone").select("node", "depth", "conv", *single, F.col("conv").alias("parent_conv"))
    # A node that the sketch could not clear may still lie below one that it did: both belong to one conversation.
    uncleared = whole.where("parent_alone").drop("parent_alone").withColumn("parent_conv", F.col("conv"))
    grown = whole.where("NOT parent_alone").drop("parent_alone").unionByName(branches.select("node", "depth", "conv", *single))
    under_shared = work.keep(grown.where("depth > 1").join(owners, "parent").select(*inner.columns), "under_shared")
    tops = work.keep(grown.where("depth = 1"), "tops")

    known = ends.select("conv")
    if conversations is not None:
        known = known.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv"))).distinct()
    silent = work.keep(known.join(ends.select("conv"), "conv", "left_anti"), "silent")
    everyone = known.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).first()
    no_turns = silent.agg(F.min("conv").alias("first_end"), F.count("*").alias("n_ends")).first()
    below_root = tops.agg(F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                          F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")).first()
    nodes = tops.withColumn("parent_conv", F.lit(everyone.conv)).unionByName(under_shared).unionByName(inner).unionByName(uncleared)
    if everyone.n_convs:
        facts = {"node": _root(), "depth": F.lit(0)} | {name: F.lit(value) for row in (everyone, no_turns, below_root)
                                                     for name, value in row.asDict().items()}
        root = turns.sparkSession.range(1).select(*[
            facts.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in nodes.schema])
        nodes = root.unionByName(nodes)
    return Trie(nodes, ends.select("conv", "node").unionByName(silent.select("conv", _root().alias("node"))))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's parts, joined by commas; parts come in order, one after the other."""
    node, digest = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["node"] != node:
                if node is not None:
                    yield _hashed(node, digest)
                node, digest = row["node"], hashlib.sha256(row["ids"].encode())
            else:
                digest.update(b"," + row["ids"].encode())
    if node is not None:
        yield _hashed(node, digest)


def _hashed(node: dict, digest: hashlib._Hash) -> pa.RecordBatch:
    kind = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.record_batch({"node": pa.array([node], kind), "ends_sha256": pa.array([digest.hexdigest()])})


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``: SHA-256 of the ids that end there, ascending and joined by commas.

    Ids are first joined within ranges of ids, so a node at which very many conversations end
    comes as a few long parts, which are hashed one after the other.
    """
    several = trie.nodes.where("n_ends > 1")
    parts = (trie.ends.join(several.select("node"), "node").repartitionByRange("conv").withColumn("part", F.spark_partition_id())
             .groupBy("node", "part").agg(F.sort_array(F.collect_list("conv")).alias("ids"))
             .select("node", "part", F.array_join(F.transform("ids", lambda c: c.cast("string")), ",").alias("ids")))
    listed = parts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(_hash_lists, f"node {NODE}, ends_sha256 string")
    alone = F.sha2(F.coalesce(F.col("first_end").cast("string"), F.lit("")), 256)
    return several.join(listed, "node").unionByName(trie.nodes.where("n_ends < 2").withColumn("ends_sha256", alone))
