"""Near-duplicate groups by SimHash, found around the anchors of a covering code.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most
``max_distance`` bits. Then one half of the bits differs in at most ``max_distance // 2``
places. On each half of 32 bits the anchors are the words of the perfect Hamming code over
31 bits, with the last bit free: every value lies within one bit of exactly one anchor, its
home. A linked value lies within that bit plus the half's share of the distance, so each
fingerprint is copied to all anchors in that reach (17 on average for up to 3 bits), and
each anchor compares the fingerprints at home there with all that reached it. With 2^27
anchors a half, few fingerprints meet. Equal fingerprints are merged before, so copies
cost one row each.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.storage import Workspace
from tablescrub.operators.graph import connected_components
from tablescrub.operators.keys import broadcast_if_small

SEED = 42
_HALF_BITS, _CODE_BITS, _CHECKS = 32, 31, 5
#: The bits that are set in each value of a byte, lowest first.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in zip(*parts)], np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc, print``: each row's fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.record_batch({"doc": batch.column("doc"), "print": pa.array(found, pa.int64())})

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"doc {source.schema['doc'].dataType.simpleString()}, print bigint")


def _syndrome_of(value: int) -> int:
    """XOR of the numbers, from 1, of the code bits that are set; 0 marks an anchor."""
    result = 0
    for i in range(_CODE_BITS):
        if value >> i & 1:
            result ^= i + 1
    return result


def _steps(reach: int) -> Column:
    """For each syndrome, the bit patterns of up to ``reach`` bits that lead to an anchor."""
    found: list[list[int]] = [[] for _ in range(1 << _CHECKS)]
    for weight in range(reach + 1):
        for places in itertools.combinations(range(_HALF_BITS), weight):
            pattern = sum(1 << p for p in places)
            found[_syndrome_of(pattern)].append(pattern)
    return F.lit(found).cast("array<array<bigint>>")


def _syndrome(value: Column) -> Column:
    result = F.lit(0)
    for check in range(_CHECKS):
        members = sum(1 << i for i in range(_CODE_BITS) if (i + 1) >> check & 1)
        odd = F.bit_count(value.bitwiseAND(F.lit(members).cast("bigint"))) % 2
        result = result + odd * (1 << check)
    return result.cast("int")


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``src, dst``: the nodes whose distinct fingerprints differ in at most ``max_distance`` bits.

    ``prints`` has ``print`` (each value once) and ``node``.
    """
    low = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF).cast("bigint"))
    high = F.shiftrightunsigned("print", 32)
    halves = (prints.select("print", "node", F.posexplode(F.array(low, high)).alias("half", "value"))
              .withColumn("syndrome", _syndrome(F.col("value"))))
    home = F.when(F.col("syndrome") == 0, F.lit(0).cast("bigint")).otherwise(
        F.expr("shiftleft(1L, syndrome - 1)"))
    at_home = halves.select("half", F.col("value").bitwiseXOR(home).alias("anchor"),
                            F.col("print").alias("home_print"), F.col("node").alias("src"))
    steps = F.element_at(_steps(1 + max_distance // 2), F.col("syndrome") + 1)
    reached = (halves.select("half", "value", "print", "node", F.explode(steps).alias("step"))
               .select("half", F.col("value").bitwiseXOR(F.col("step")).alias("anchor"), "print", F.col("node").alias("dst")))
    near = F.bit_count(F.col("home_print").bitwiseXOR(F.col("print"))) <= max_distance
    # Sizes are estimated without the copies made here, so Spark could take either side for small enough to broadcast.
    return at_home.join(reached.hint("merge"), ["half", "anchor"]).where((F.col("home_print") < F.col("print")) & near).select("src", "dst")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id in the group, one row per input row. Other columns are not read. A null,
    empty or blank text has the fingerprint zero and is linked like any other. Rows that
    repeat an id count as one document. A row without an id belongs to the group of its
    fingerprint, or to none (null) if no row there has an id.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.keep(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = work.keep(prints.groupBy("print").agg(F.min("doc").alias("node")), "distinct_fingerprints")
    known = nodes.where("node IS NOT NULL")
    edges = work.keep(links(known, max_distance), "links")
    components = connected_components(known, edges)
    n_prints = nodes.count()
    groups = work.keep(nodes.join(broadcast_if_small(components, n_rows=n_prints), "node", "left").select("print", "component"), "groups")
    return prints.join(broadcast_if_small(groups, n_rows=n_prints), "print").select(
        F.col("doc").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))
