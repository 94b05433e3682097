"""Streams: any order of arrival, stops and restarts give what one batch job gives.

All file contents here are made up for the tests.
"""

from tablescrub.operators import landing
from tablescrub.streaming import batches, streams

LINES = "file_id long, line_no long, line string"
# The headers of files 1, 2 and 3 arrive last, first and in the middle; file 4 never gets one.
ARRIVALS = [
    [(1, 1, "a\tb"), (1, 2, "a"), (2, 0, "x\ty\r"), (2, 1, "1"), (3, 1, "1\t2\t3"), (4, 1, "?")],
    [(3, 0, "﻿p\tq"), (2, 2, "1\t2\r"), (2, 3, ""), (1, 3, "a\tb\tc"), (3, 2, "1\t2")],
    [(1, 0, "k\tl"), (3, 3, "1"), (2, 4, "1\t2\t3"), (1, 4, "\r")],
]


def _arrive(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_quarantine_waits_for_headers_and_resumes(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "BATCHES_PER_WHOLE", 2)
    for rows in ARRIVALS:
        _arrive(spark, f"{scratch}/lines", rows, LINES)
        source = streams.read_stream(spark, f"{scratch}/lines", spark.createDataFrame([], LINES).schema, max_files_per_trigger=1)
        got = streams.quarantine_lines(source, f"{scratch}/state", f"{scratch}/checkpoint")
    whole = landing.malformed_lines(spark.createDataFrame([r for rows in ARRIVALS for r in rows], LINES))
    expected = sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, got.collect())) == expected and len(expected) == 6
    waiting = batches.BatchTables(spark, f"{scratch}/state").read("waiting", LINES)
    assert [tuple(r) for r in waiting.collect()] == [(4, 1, "?")]


def test_tallies_by_day_with_late_rows_and_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "BATCHES_PER_WHOLE", 2)
    schema = "at string, borough string"
    for rows in ([("2024-01-01", "N/A"), ("2024-01-02", None)], [("2024-01-01", "Queens")], [("2024-01-02", " none "), ("2024-01-01", None)]):
        _arrive(spark, f"{scratch}/calls", rows, schema)
        source = streams.read_stream(spark, f"{scratch}/calls", spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        tallies = streams.missing_by_day(source, "at", ["borough"])
        got = streams.upsert_batches(tallies, f"{scratch}/state", f"{scratch}/checkpoint", ["day", "col_name"])
    assert sorted((str(r.day), r.n_rows, r.n_null, r.n_disguised) for r in got.collect()) == [("2024-01-01", 3, 1, 1), ("2024-01-02", 2, 1, 1)]


def test_replayed_batches_count_once(spark, scratch):
    tables = batches.BatchTables(spark, scratch)
    assert tables.read("t", "x long").count() == 0
    for batch_id, whole in ((0, False), (1, False), (1, False), (2, True), (3, False)):
        tables.write(spark.createDataFrame([(batch_id,)], "x long"), "t", batch_id, whole=whole)
    assert sorted(r.x for r in tables.read("t", "x long", before=2).collect()) == [0, 1]
    assert sorted(r.x for r in tables.read("t", "x long").collect()) == [2, 3]
