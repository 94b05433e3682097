"""Landed files: line accounts, written tables, the ledger and typed loads.

All file contents here are made up for the tests.
"""

import datetime as dt
from pathlib import Path

from tablescrub.jobs import landing_jobs
from tablescrub.operators import landing

FILES = [(1, "a", "x.tsv", 5), (2, "b", "y.tsv", None), (3, "c", "z.tsv", None), (4, "a", "w.tsv", 0)]
LINES = [
    # A reordered header with a byte-order mark; the amounts are numbers stored as text.
    (1, 0, "﻿cost\tname\r"), (1, 1, "$1,200\tann \r"), (1, 2, "7\tN/A"), (1, 3, "\tbob"), (1, 4, "1\t2\t3"), (1, 5, ""),
    (1, 6, "8\tcy"), (1, 7, "9\tdee"), (1, 8, "x\teve"),
    # No header.
    (2, 1, "1\t2"),
    # A header alone.
    (3, 0, "only"),
]


def _tables(spark):
    return (spark.createDataFrame(FILES, "file_id long, dataset_id string, file_name string, declared_rows long"),
            spark.createDataFrame(LINES, "file_id long, line_no long, line string"))


def test_every_line_is_accounted_for(spark, scratch):
    files, lines = _tables(spark)
    judged = landing.judge_lines(files, lines)
    got = {r.file_id: tuple(r)[2:] for r in landing.account_for_files(files, lines, judged).collect()}
    # lines, malformed, null, unparsable, disguised, kept, numeric columns
    assert got == {1: (7, 1, 1, 1, 1, 3, ["cost"]), 2: (1, 1, 0, 0, 0, 0, None), 3: (0, 0, 0, 0, 0, 0, []), 4: (0, 0, 0, 0, 0, 0, None)}
    assert "ReadSchema: struct<fate:string>" in judged.select("fate")._jdf.queryExecution().toString()
    landing.write_clean_files(files, lines, judged, f"{scratch}/clean")
    written = {p.parts[-3]: p.read_text().splitlines() for p in Path(scratch, "clean").rglob("part-*.txt")}
    assert written == {"file_id=1": ["cost\tname", "1200.0\tann", "8.0\tcy", "9.0\tdee"], "file_id=3": ["only"]}


def test_ledger_resumes_where_it_stopped(spark, scratch):
    files, lines = _tables(spark)
    whole = landing.FileLedger(spark, f"{scratch}/whole").run(files, lines)
    part = landing.FileLedger(spark, f"{scratch}/part").run(files, lines, files_per_batch=2, max_batches=1)
    assert 0 < part.count() < len(FILES)
    resumed = landing.FileLedger(spark, f"{scratch}/part").run(files, lines, files_per_batch=2)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    again = landing.FileLedger(spark, f"{scratch}/part").run(files, lines)
    assert again.count() == len(FILES)


def test_times_do_not_depend_on_the_session_time_zone(spark):
    lines = spark.createDataFrame([(1, 1, "03/09/2025 02:30:00 AM"), (1, 2, "13/13/2025 02:30:00 AM"), (1, 3, "07/01/1969 12:00:05 PM")],
                                  "file_id long, line_no long, line string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = landing.typed_fields(lines, ["at"], {"at": "timestamp"}).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["at"] for r in got] == [dt.datetime(2025, 3, 9, 2, 30), None, dt.datetime(1969, 7, 1, 12, 0, 5)]


def test_files_with_repeated_column_names_take_part(spark):
    rows = [(1, "a", ["x", "y"], [1.0, 2.0]), (2, "a", ["y", "x", "x"], [4.0, 3.0, 9.0]), (3, "a", ["x", "x", "y"], [None, 5.0, 6.0]),
            (4, "b", ["z"], [7.0]), (5, "c", ["x"], [8.0]), (6, "a", ["x"], [1.0])]
    kept = spark.createDataFrame(rows, "rid long, dataset_id string, header array<string>, numbers array<double>")
    found = landing_jobs._side_by_side(kept, {"a": ["x", "y"], "b": ["z"]})
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1.0, 2.0), (2, "a", 3.0, 4.0), (3, "a", 5.0, 6.0), (4, "b", 7.0, 0.0), (6, "a", 1.0, None)]
