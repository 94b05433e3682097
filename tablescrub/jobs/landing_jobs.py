"""Jobs over landed tab-separated files: parsing, header checks, quarantine, typed loads,
the resumable ledger, per-file cleaning and the batch clean-then-detect run."""

from __future__ import annotations

import json
import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.operators import clustering, findings, landing
from tablescrub.operators.rows import with_row_id
from tablescrub.plans import pipelines
from tablescrub.session import committed, state_folder, stored, work_folder
from tablescrub.sources.tables import read_table

# Service-request datasets and the positional layout of their files.
SERVICE_DATASETS = ("z4kc-61ra", "b9fn-w2tq")
SERVICE_FIELDS = ("unique_key", "created_at", "agency", "complaint_type", "borough", "incident_zip",
                  "latitude", "longitude")
SERVICE_TYPES = {"unique_key": "long", "created_at": "timestamp", "latitude": "double", "longitude": "double"}


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "tsv_lines")


def _files(spark, data_dir):
    return read_table(spark, data_dir, "landed_files")


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "dataset_catalog")


def parse_tsv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field of every well-formed data line, named by its file's header."""
    return landing.data_cells(_lines(spark, data_dir))


def validate_tsv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's header compared with its dataset's catalogued columns."""
    return landing.validate_headers(_files(spark, data_dir), _lines(spark, data_dir), _catalog(spark, data_dir))


def quarantine_malformed_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose field count differs from their header's, written to a quarantine table."""
    bad = landing.malformed_lines(_lines(spark, data_dir))
    out = f"{work_folder(spark, 'quarantine_malformed_tsv_lines')}/quarantine"
    bad.write.parquet(out)
    return spark.read.parquet(out)


def latest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landing per file name, the latest, with how often the name landed."""
    return landing.latest_landings(_files(spark, data_dir))


def load_service_call_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the landed service-request files; malformed lines are quarantined.

    Rows are appended to a table partitioned by dataset. Files that it already holds are
    not loaded again.
    """
    files = _files(spark, data_dir).where(F.col("dataset_id").isin(*SERVICE_DATASETS))
    lines = _lines(spark, data_dir).join(files.select("file_id", "dataset_id"), "file_id")
    out = state_folder(spark, "load_service_call_files", data_dir)
    table, quarantine = f"{out}/service_requests", f"{out}/quarantine"
    for path, rows in ((quarantine, landing.lines_of_other_width(lines, len(SERVICE_FIELDS))),
                       (table, landing.typed_fields(lines, SERVICE_FIELDS, SERVICE_TYPES))):
        if committed(spark, path):
            rows = rows.join(spark.read.parquet(path).select("file_id").distinct(), "file_id", "left_anti")
        writer = rows.write.mode("append")
        (writer.partitionBy("dataset_id") if path == table else writer).parquet(path)
    return spark.read.parquet(table).select(
        "file_id", "line_no", *SERVICE_FIELDS)


def landed_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every landed file once with a durable ledger; returns the per-file line counts."""
    ledger = landing.FileLedger(spark, state_folder(spark, "landed_file_ledger", data_dir))
    done = ledger.run(_files(spark, data_dir), _lines(spark, data_dir))
    return done.select("file_id", "dataset_id", "file_name", "data_lines", "blank_lines",
                       "malformed_lines", "declared_matches")


def cleaning_account_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each landed file by its own header; per file, its lines kept and dropped, by reason.

    The cleaned tables are left in a new ``run-..`` folder of the job's state folder.
    """
    files, lines = _files(spark, data_dir), _lines(spark, data_dir)
    judged = landing.judge_lines(files, lines)
    runs = state_folder(spark, "clean_landed_files", data_dir)
    landing.write_clean_files(files, lines, judged, f"{runs}/run-{time.time_ns()}")
    return landing.account_for_files(files, lines, judged)


def clean_landed_tsv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every landed file, whatever its dataset, into a table of its own.

    Returns per file the lines read, the lines kept and the columns made numeric.
    """
    return cleaning_account_landed_files(spark, data_dir).select("file_id", "dataset_id", "n_lines", "n_kept", "numeric_columns")


def _side_by_side(kept: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """``rid, dataset_id, m0, m1, ..``: each dataset's named columns, then zeros up to the widest one.

    Where a file's header repeats a name, the first of these columns that holds a number counts.
    """
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("dataset_id")]
    numbers = F.filter(F.arrays_zip("header", "numbers"), lambda c: c["numbers"].isNotNull())
    named = kept.where(F.col("dataset_id").isin(*names)).withColumns({"names": known, "values": numbers})

    def value(i: int):
        return F.get(F.filter("values", lambda c: c["header"] == F.get("names", F.lit(i))), F.lit(0))["numbers"]

    return stored(named.select("rid", "dataset_id", *[
        F.when(F.size("names") > i, value(i)).otherwise(0.0).alias(f"m{i}")
        for i in range(max(map(len, names.values())))]), "side_by_side")


def run_batch_clean_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all landed files, then run every detector on each dataset; one combined summary.

    One row per table, column and method: rows flagged and their share of the cleaned rows,
    zeros included. A dataset without cleaned rows has one row without column and method.
    All datasets go through each detector together, as groups of one table; column ``*``
    stands for the detector that judges all numeric columns of a dataset at once.
    """
    files = _files(spark, data_dir)
    judged = landing.judge_lines(files, _lines(spark, data_dir))
    kept = with_row_id(judged.where("fate = 'kept'").select("dataset_id", "header", "fields", "numbers", "numeric"), "rid")
    cells = stored(kept.select("rid", "dataset_id", "numeric", F.posexplode(F.arrays_zip("header", "fields", "numbers")).alias("at", "cell")).select(
        "rid", F.to_json(F.struct("dataset_id", "cell.header")).alias("col_name"), F.col("cell.numbers").alias("x"),
        F.col("cell.fields").alias("value"), F.array_contains("numeric", F.col("at")).alias("is_number")), "cells")
    numbers, texts = cells.where("is_number").select("rid", "col_name", "x"), cells.where("NOT is_number").select("rid", "col_name", "value")
    found = stored(pipelines.number_findings(numbers, "rid"), "number_findings")
    votes = findings.vote(found).select("rid", "col_name", F.lit("vote").alias("method"), F.col("no_appeared").cast("double").alias("score"))
    flagged = [found, votes, pipelines.text_findings(texts, "rid")]

    series = [(r.col_name, r.is_number) for r in cells.select("col_name", "is_number").distinct().collect()]
    run = [(name, method) for name, is_number in series
           for method in ((*findings.NUMERIC_VOTERS, "vote") if is_number else ("length", "frequency"))]
    measures = defaultdict(set)
    for name, is_number in series:
        if is_number:
            measures[json.loads(name)["dataset_id"]].add(json.loads(name)["header"])
    together = {dataset: sorted(names) for dataset, names in measures.items() if len(names) > 1}
    if together:
        far = clustering.kmeans_outliers(_side_by_side(kept, together), [f"m{i}" for i in range(max(map(len, together.values())))],
                                         keys=["dataset_id"], init="quantile")
        name = F.to_json(F.struct("dataset_id", F.lit(findings.ALL_COLUMNS).alias("header")))
        flagged.append(findings.as_long_findings(far.withColumn("col_name", name), "rid", "kmeans", "dist_c"))
        run += [(json.dumps({"dataset_id": d, "header": findings.ALL_COLUMNS}, separators=(",", ":")), "kmeans") for d in together]

    counts = findings.union_findings(*flagged).groupBy("col_name", "method").agg(F.count_distinct("rid").alias("n_flagged"))
    named = F.from_json("col_name", "dataset_id string, header string")
    done = (spark.createDataFrame(run, "col_name string, method string").join(counts, ["col_name", "method"], "left")
            .select(named.alias("of"), "method", "n_flagged").select("of.dataset_id", F.col("of.header").alias("col_name"), "method", "n_flagged"))
    tables = _catalog(spark, data_dir).select("dataset_id").union(files.select("dataset_id")).distinct()
    sizes = kept.groupBy("dataset_id").agg(F.count("*").alias("n_rows"))
    n = F.coalesce("n_flagged", F.lit(0)).cast("long")
    return tables.join(sizes, "dataset_id", "left").join(done, "dataset_id", "left").select(
        F.col("dataset_id").alias("table_name"), "col_name", "method", n.alias("n_flagged"),
        F.round(100.0 * n / F.col("n_rows"), 2).alias("pct"))


PARSE_TSV_FIELDS_SQL = r"""
WITH l AS (SELECT file_id, line_no, line,
             CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t FROM tsv_lines),
h AS (SELECT file_id, string_split(CASE WHEN starts_with(t, chr(65279)) THEN t[2:] ELSE t END, chr(9)) AS hdr
      FROM l WHERE line_no = 0),
d AS (SELECT l.file_id, l.line_no, string_split(l.t, chr(9)) AS f, h.hdr FROM l JOIN h USING (file_id)
      WHERE l.line_no > 0 AND l.t <> '' AND len(string_split(l.t, chr(9))) = len(h.hdr))
SELECT file_id, line_no, CAST(i AS INTEGER) AS field_no, hdr[i] AS column_name, f[i] AS value
FROM d, range(1, len(f) + 1) r(i)
"""

QUARANTINE_MALFORMED_TSV_LINES_SQL = r"""
WITH l AS (SELECT file_id, line_no, line,
             CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t FROM tsv_lines),
h AS (SELECT file_id, len(string_split(CASE WHEN starts_with(t, chr(65279)) THEN t[2:] ELSE t END, chr(9))) AS n
      FROM l WHERE line_no = 0)
SELECT l.file_id, l.line_no, l.line, CAST(h.n AS INTEGER) AS expected_fields,
       CAST(len(string_split(l.t, chr(9))) AS INTEGER) AS actual_fields
FROM l JOIN h USING (file_id)
WHERE l.line_no > 0 AND l.t <> '' AND len(string_split(l.t, chr(9))) <> h.n
"""

LATEST_LANDED_FILES_SQL = """
SELECT file_id, dataset_id, file_name, landed_at, declared_rows, size_bytes,
       count(*) OVER (PARTITION BY file_name) AS times_landed
FROM landed_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
"""
