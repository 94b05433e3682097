"""Landed tab-separated files held as lines: ``(file_id, line_no, line)``.

Line 0 of a file is its header. Every line loses one trailing carriage return
before it is split at tabs (there is no quoting), so its field count is one plus
its number of tabs. Headers lose one leading byte-order mark. Lines are joined
to their file's header on ``file_id``: the header table has one row per file, so
adaptive execution broadcasts it when it is small and the line side is never
shuffled more than once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.text import is_disguised_missing, parse_numeric_text, trim_spaces
from tablescrub.operators.keys import settled
from tablescrub.session import committed, list_dirs, stored

BOM = "\ufeff"
LINES_PER_PART = 1_000_000
FILES_PER_BATCH = 10_000


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.char_length(line) - F.lit(1))).otherwise(line)


def field_count(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, "\t", "")) + 1).cast("int")


def split_fields(text: Column) -> Column:
    return F.split(text, "\t", -1)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with a line 0: ``file_id, bom, header`` (the names) and ``n_fields``."""
    h = lines.where(F.col("line_no") == 0).select("file_id", F.col("line").alias("_raw")).dropDuplicates(["file_id"])
    bom = F.col("_raw").startswith(BOM)
    text = strip_cr(F.when(bom, F.expr("substring(_raw, 2)")).otherwise(F.col("_raw")))
    return h.select("file_id", bom.alias("bom"), split_fields(text).alias("header"),
                    field_count(text).alias("n_fields"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header with ``text`` (no trailing CR), ``blank``, ``actual_fields``,
    ``expected_fields`` (null when the file has no header) and ``malformed``."""
    body = lines.where(F.col("line_no") > 0).withColumn("text", strip_cr(F.col("line")))
    h = headers(lines).select("file_id", F.col("n_fields").alias("expected_fields"), "header")
    out = body.join(h, "file_id", "left")
    blank = F.col("text") == ""
    actual = field_count(F.col("text"))
    malformed = ~blank & F.col("expected_fields").isNotNull() & (actual != F.col("expected_fields"))
    return out.select("*", blank.alias("blank"), actual.alias("actual_fields"), malformed.alias("malformed"))


def data_cells(lines: DataFrame) -> DataFrame:
    """One row per field of each well-formed data line: ``file_id, line_no, field_no, column_name, value``."""
    good = classify_lines(lines).where(~F.col("blank") & F.col("expected_fields").isNotNull()
                                       & ~F.col("malformed"))
    return (good.select("file_id", "line_no", "header",
                        F.posexplode(split_fields(F.col("text"))).alias("_pos", "value"))
            .select("file_id", "line_no", (F.col("_pos") + 1).cast("int").alias("field_no"),
                    F.element_at("header", F.col("_pos") + 1).alias("column_name"), "value"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header whose field count differs from the header's."""
    return classify_lines(lines).where(F.col("malformed")).select(
        "file_id", "line_no", "line", "expected_fields", "actual_fields")


def validate_headers(files: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per landed file: ``has_header, bom, header_ok, missing, extra`` against the catalog's columns."""
    h = headers(lines).select("file_id", "bom", "header")
    cat = catalog.select("dataset_id", F.col("columns").alias("_expected"))
    j = files.select("file_id", "dataset_id").join(h, "file_id", "left").join(cat, "dataset_id", "left")
    has_header = F.col("header").isNotNull()
    in_catalog = F.col("_expected").isNotNull()
    empty = F.array().cast("array<string>")
    missing = (F.when(~in_catalog, empty)
               .when(~has_header, F.col("_expected"))
               .otherwise(F.filter("_expected", lambda c: ~F.array_contains(F.col("header"), c))))
    extra = (F.when(~has_header, empty)
             .when(~in_catalog, F.col("header"))
             .otherwise(F.filter("header", lambda c: ~F.array_contains(F.col("_expected"), c))))
    ok = has_header & in_catalog & F.coalesce(F.col("header") == F.col("_expected"), F.lit(False))
    return j.select("file_id", "dataset_id", has_header.alias("has_header"),
                    F.coalesce(F.col("bom"), F.lit(False)).alias("bom"), ok.alias("header_ok"),
                    missing.alias("missing"), extra.alias("extra"))


def latest_landings(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """One landing per file name: the latest (ties to the greater ``file_id``), with ``times_landed``."""
    cols = files.columns
    row = F.struct(*[F.col(c) for c in cols])
    best = files.groupBy(name_col).agg(
        F.max_by(row, F.struct(F.col("landed_at"), F.col("file_id"))).alias("_row"),
        F.count(F.lit(1)).alias("times_landed"))
    return best.select(*[F.col("_row")[c].alias(c) for c in cols], "times_landed")


def _wall_clock(text: Column, pattern: str) -> Column:
    """The time that a text states, whatever the session's time zone; null if unreadable."""
    in_utc = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{pattern} xxx"))
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.unix_micros(in_utc).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)"))


def lines_of_other_width(lines: DataFrame, width: int) -> DataFrame:
    """Non-empty lines after the header that do not have ``width`` fields."""
    text = strip_cr(F.col("line"))
    return (lines.where((F.col("line_no") > 0) & (text != "") & (field_count(text) != width))
            .select("file_id", "line_no", "line", F.lit(width).alias("expected_fields"), field_count(text).alias("actual_fields")))


def typed_fields(lines: DataFrame, names: Sequence[str], types: dict[str, str],
                 formats: dict[str, str] | None = None) -> DataFrame:
    """Lines with exactly ``len(names)`` fields (not empty, header excluded), typed by position.

    ``types`` maps a field name to ``long``, ``double`` or ``timestamp``; other fields stay text.
    Values that do not parse become null.
    """
    formats = formats or {}
    body = (lines.where(F.col("line_no") > 0).withColumn("_t", strip_cr(F.col("line")))
            .where((F.col("_t") != "") & (field_count(F.col("_t")) == len(names)))
            .withColumn("_f", split_fields(F.col("_t"))))
    cols = []
    for i, name in enumerate(names):
        raw = F.element_at("_f", i + 1)
        kind = types.get(name)
        if kind == "long":
            v = F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("long"))
        elif kind == "double":
            v = F.when(raw.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), raw.try_cast("double"))
        elif kind == "timestamp":
            v = _wall_clock(raw, formats.get(name, "MM/dd/yyyy hh:mm:ss a"))
        else:
            v = raw
        cols.append(v.alias(name))
    return body.select(*[c for c in lines.columns if c not in ("line",)], *cols)


def file_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file: ``data_lines, blank_lines, malformed_lines, declared_matches``."""
    c = classify_lines(lines).groupBy("file_id").agg(
        F.count_if(~F.col("blank")).alias("data_lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(F.col("malformed")).alias("malformed_lines"))
    j = files.join(c, "file_id", "left")
    zero = F.lit(0).cast("long")
    data = F.coalesce(F.col("data_lines"), zero)
    return j.select("file_id", "dataset_id", "file_name", data.alias("data_lines"),
                    F.coalesce(F.col("blank_lines"), zero).alias("blank_lines"),
                    F.coalesce(F.col("malformed_lines"), zero).alias("malformed_lines"),
                    F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == data)
                    .alias("declared_matches"))


def judge_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every non-empty line after a file's header, with its fields and what becomes of it.

    Columns: ``dataset_id, file_id, line_no, header, fields, numeric`` (positions, from 0, of
    the file's numeric columns), ``numbers`` (their values, null elsewhere) and ``fate``: the
    first of ``malformed`` (not as many fields as the header), ``null`` (an empty field),
    ``unparsable`` (text in a numeric column), ``disguised`` (a word for missing in another
    column) and ``kept``. A column is numeric if under 30% of its fields fail to parse, over
    lines with all fields present. Lines of files without a header are malformed.
    """
    whole = F.coalesce(F.col("actual_fields") == F.col("expected_fields"), F.lit(False))
    split = (classify_lines(lines).where("NOT blank").join(files.select("file_id", "dataset_id"), "file_id")
             .select("dataset_id", "file_id", "line_no", "header", split_fields(F.col("text")).alias("fields"), whole.alias("whole"))
             .withColumns({"filled": ~F.array_contains("fields", ""), "parsed": F.transform("fields", lambda f: parse_numeric_text(f))}))
    split = stored(split, "parsed_lines")
    failed = F.count_if(F.col("number").isNull())
    numeric = (split.where("whole AND filled").select("file_id", F.posexplode("parsed").alias("at", "number"))
               .groupBy("file_id", "at").agg((10 * failed < 3 * F.count("*")).alias("numeric")).where("numeric")
               .groupBy("file_id").agg(F.sort_array(F.collect_list("at")).alias("numeric")))
    columns = F.coalesce("numeric", F.array().cast("array<int>"))
    judged = split.join(settled(numeric), "file_id", "left").withColumn("numeric", columns).withColumn(
        "numbers", F.transform("parsed", lambda number, i: F.when(F.array_contains("numeric", i), number)))
    unparsable = F.exists("numeric", lambda i: F.get("numbers", i).isNull())
    disguised = F.exists(F.transform("fields", lambda f, i: ~F.array_contains("numeric", i) & is_disguised_missing(f)), lambda x: x)
    fate = (F.when(~F.col("whole"), "malformed").when(~F.col("filled"), "null").when(unparsable, "unparsable")
            .when(disguised, "disguised").otherwise("kept"))
    return stored(judged.select("dataset_id", "file_id", "line_no", "header", "fields", "numeric", "numbers", fate.alias("fate")), "judged_lines")


def account_for_files(files: DataFrame, lines: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per file: its lines by fate, and the names of its numeric columns.

    ``numeric_columns`` is null for a file without a header.
    """
    fates = ("malformed", "null", "unparsable", "disguised", "kept")
    counts = judged.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), F.max("numeric").alias("numeric"),
        *[F.count_if(F.col("fate") == f).alias(f"n_{f}") for f in fates])
    names = F.transform(F.coalesce("numeric", F.array().cast("array<int>")), lambda i: F.get("header", i))
    return (files.select("file_id", "dataset_id").join(counts, "file_id", "left").join(headers(lines), "file_id", "left")
            .select("file_id", "dataset_id", *[F.coalesce(f"n_{c}", F.lit(0)).cast("long").alias(f"n_{c}") for c in ("lines", *fates)],
                    F.when(F.col("header").isNotNull(), names).alias("numeric_columns")))


def write_clean_files(files: DataFrame, lines: DataFrame, judged: DataFrame, path: str) -> None:
    """Write the kept lines of each file as a headed tab-separated table of its own.

    Each goes to ``dataset_id=../file_id=../part=..`` under ``path``, a part holding up to
    ``LINES_PER_PART`` lines and the header, so no task has to write a whole large file.
    """
    part = F.expr(f"line_no div {LINES_PER_PART}")
    value = F.array_join(F.transform("fields", lambda f, i: F.coalesce(F.get("numbers", i).cast("string"), trim_spaces(f))), "\t")
    kept = judged.where("fate = 'kept'").select("dataset_id", "file_id", part.alias("part"), "line_no", value.alias("value"))
    parts = kept.select("file_id", "part").union(files.select("file_id", F.lit(0).cast("long"))).distinct()
    heads = (parts.join(headers(lines), "file_id").join(files.select("file_id", "dataset_id"), "file_id")
             .select("dataset_id", "file_id", "part", F.lit(0).cast("long").alias("line_no"), F.array_join("header", "\t").alias("value")))
    place = ["dataset_id", "file_id", "part"]
    (kept.unionByName(heads).repartition("file_id", "part").sortWithinPartitions(*place, "line_no")
     .select(*place, "value").write.partitionBy(*place).text(path))


class FileLedger:
    """Process landed files exactly once, recording each finished batch durably.

    Each batch writes its well-formed lines (by dataset and file), its malformed lines and
    then its ledger records under its own name below ``root``. Only batches whose records
    were committed count, so a run stopped at any point and restarted redoes at most the
    unfinished batch and never repeats a recorded file. Nothing is overwritten.
    """

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _finished(self, table: str) -> DataFrame | None:
        batches = [d for d in list_dirs(self.spark, f"{self.root}/ledger") if committed(self.spark, f"{self.root}/ledger/{d}")]
        return self.spark.read.parquet(*[f"{self.root}/{table}/{b}" for b in batches]) if batches else None

    def recorded(self) -> DataFrame | None:
        """One row per finished file, or ``None`` before the first batch is done."""
        return self._finished("ledger")

    def quarantined(self) -> DataFrame | None:
        """The malformed lines of all finished files."""
        return self._finished("quarantine")

    def run(self, files: DataFrame, lines: DataFrame, *, files_per_batch: int = FILES_PER_BATCH,
            max_batches: int | None = None) -> DataFrame | None:
        """Process the files not yet recorded, or as many batches of them as allowed; returns the ledger.

        A batch is a range of file ids, so that a scan of lines kept in that order skips the rest.
        """
        done = self.recorded()
        todo = files if done is None else files.join(done.select("file_id"), "file_id", "left_anti")
        n_batches = -(-todo.count() // files_per_batch)
        inner = [i / n_batches for i in range(1, n_batches)]
        edges = [None, *(sorted(set(todo.approxQuantile("file_id", inner, 0.0))) if inner else []), None]
        ranges = list(zip(edges, edges[1:])) if n_batches or done is None else []
        for low, high in ranges[:max_batches]:
            inside = F.lit(True)
            if low is not None:
                inside = inside & (F.col("file_id") > int(low))
            if high is not None:
                inside = inside & (F.col("file_id") <= int(high))
            self._process(todo.where(inside), lines.where(inside))
        return self.recorded()

    def _process(self, files: DataFrame, lines: DataFrame) -> None:
        batch = f"batch-{uuid.uuid4().hex}"
        classified = classify_lines(lines).join(files.select("file_id", "dataset_id"), "file_id")
        good = classified.where("NOT blank AND NOT malformed").select("dataset_id", "file_id", "line_no", "text")
        bad = classified.where("malformed").select("dataset_id", "file_id", "line_no", "line", "expected_fields", "actual_fields")
        good.write.partitionBy("dataset_id", "file_id").parquet(f"{self.root}/lines/{batch}")
        bad.write.parquet(f"{self.root}/quarantine/{batch}")
        file_line_counts(files, lines).write.parquet(f"{self.root}/ledger/{batch}")
