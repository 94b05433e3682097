"""Shards by jump consistent hashing."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tablescrub.llm.shards import assign_shards, jump, write_shards


def _jump(draw, shards):
    """The same walk in plain Python, with draws by key and shard."""
    shard, later = 0, 0
    while later < shards:
        shard = later
        later = ((shard + 1) << 31) // draw[shard]
    return shard, later


def test_equals_walk_in_python(spark):
    keys = spark.range(2000).withColumn("draws", F.expr("transform(sequence(0L, 99L), s -> shiftrightunsigned(xxhash64(id, s), 33) + 1)"))
    for shards in (1, 2, 24, 100):
        for row in keys.select("draws", jump(F.col("id"), shards).alias("at")).collect():
            assert tuple(row["at"]) == _jump(row.draws, shards)


def test_growth_moves_rows_into_the_new_shard_only(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id").repartition(7)
    now = {r.doc_id: r for r in assign_shards(docs, 9).collect()}
    grown = {r.doc_id: r.shard for r in assign_shards(docs, 10).collect()}
    assert {d: r.grown_shard for d, r in now.items()} == grown
    moved = [d for d, r in now.items() if r.shard != grown[d]]
    assert {grown[d] for d in moved} == {9}
    assert 1700 < len(moved) < 2300
    assert all(2000 < n < 2450 for n in Counter(r.shard for r in now.values()).values())


def test_slots_have_no_gaps(spark):
    """Also where one id, and rows without an id, hold a third of all rows each."""
    rows = [(7, "a")] * 500 + [(None, None)] * 500 + [(i, "b") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, shard string").repartition(6)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in assign_shards(docs, 5).collect():
        slots[r.shard].append(r.slot)
        homes[r.doc_id].add(r.shard)
    assert sum(map(len, slots.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert assign_shards(docs.limit(0), 5).count() == 0


def test_written_shards_hold_all_rows(spark, scratch):
    docs = spark.createDataFrame([(i % 90, f"t{i}", "kept") for i in range(100)], "doc_id long, text string, shard string")
    write_shards(docs, f"{scratch}/shards", 4, rows_per_file=10)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(tuple, back.select(*docs.columns).collect())) == sorted(map(tuple, docs.collect()))
    expected = {r.doc_id: r.shard for r in assign_shards(docs, 4).collect()}
    assert all(expected[r.doc_id] == r.shard_ for r in back.collect())


def test_runs_without_python_workers(spark):
    plan = assign_shards(spark.range(10).withColumnRenamed("id", "doc_id"), 24)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
