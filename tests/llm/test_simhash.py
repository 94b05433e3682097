"""SimHash fingerprints and their groups, against a direct comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from tablescrub.llm.simhash import fingerprint, links, near_duplicates
from tablescrub.operators.keys import BROADCAST_MAX_ROWS


def _slow_fingerprint(text, k=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for text in (None, "", " \n", "One", "One TWO", "a b c", "É é K a b a b a b a b", "a\x00b c\x0bd e\x85f g"):
        assert fingerprint(text.encode() if text else None, 3) % 2**64 == _slow_fingerprint(text)


def test_links_equal_all_pairs(spark):
    rng = random.Random(3)
    values = {0, 2**64 - 1, 1, 7, 15}
    for _ in range(40):
        base = rng.getrandbits(64)
        values.add(base)
        for _ in range(8):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    table = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "print long, node long")
    for distance in (0, 1, 2, 3, 4):
        got = {tuple(sorted(r)) for r in links(table, distance).collect()}
        expected = {(i, j) for j in range(len(values)) for i in range(j)
                    if ((values[i] ^ values[j]) % 2**64).bit_count() <= distance}
        assert got == expected


def test_groups(spark):
    words = [f"w{i}" for i in range(400)]
    near = words[:200] + ["changed"] + words[201:]
    rows = [(5, " ".join(words)), (3, " ".join(near)), (9, " ".join(words)), (4, "other text altogether here"),
            (7, None), (8, ""), (None, " ".join(words)), (4, "other text altogether here")]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("clash")))
    got = sorted(((r.doc_id or -1), r.fingerprint, r.component_id) for r in out.collect())
    prints = {d: format(_slow_fingerprint(t), "016x") for d, t in rows if d}
    linked = (int(prints[5], 16) ^ int(prints[3], 16)).bit_count() <= 3
    top = 3 if linked else 5
    assert got == sorted([(-1, prints[5], top), (3, prints[3], 3), (4, prints[4], 4), (4, prints[4], 4), (5, prints[5], top),
                          (7, "0" * 16, 7), (8, "0" * 16, 7), (9, prints[5], top)])
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_of_fingerprints_are_never_broadcast(spark):
    """Each fingerprint becomes dozens of rows, more than a driver can hold, whatever the size of the table."""
    prints = spark.range(100).select(F.xxhash64("id").alias("print"), F.col("id").alias("node"))
    plan = links(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_many_fingerprints_are_never_broadcast(spark):
    """A table with a row for each fingerprint grows with the documents, however small its files are."""
    found = near_duplicates(spark.range(BROADCAST_MAX_ROWS + 1000).selectExpr("id AS doc_id", "string(id) AS text"))
    assert found.where("component_id <= doc_id").count() == BROADCAST_MAX_ROWS + 1000
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
