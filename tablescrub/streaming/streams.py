"""Structured Streaming versions of the cleaning and profiling jobs.

Every stream runs with a checkpoint folder and an exactly-once sink:

* ``clean_stream`` appends cleaned rows to a Parquet file sink, whose commit log
  keeps a restarted query from losing or repeating a row.
* ``missing_by_day`` keeps per-day tallies in Spark's state store (no watermark,
  so a call arriving years late still counts). ``upsert_batches`` writes each
  micro-batch's updated rows; the current table is the newest row per key.
* ``quarantine_lines`` holds lines until their file's header arrives, before or after
  them. Between batches it keeps a field count per file and the lines that still wait.

``drain`` runs a query with ``availableNow`` until the source is exhausted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablescrub.functions.text import is_disguised_missing, nullify_disguised, parse_numeric_text
from tablescrub.operators import landing
from tablescrub.operators.keys import broadcast_if_small, quoted
from tablescrub.session import is_file
from tablescrub.streaming.batches import BATCHES_PER_WHOLE, BatchTables


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a folder, or over one file (read through a one-file glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def drain(writer) -> None:
    """Start a stream writer with ``availableNow`` and wait until all input is processed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def clean_stream(stream: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Declared numeric columns parsed, other text trimmed, rows with any missing value dropped."""
    repaired = stream.withColumns({
        **{c: parse_numeric_text(F.col(quoted(c))) for c in numeric},
        **{c: nullify_disguised(F.col(quoted(c))) for c in text}})
    return repaired.dropna(how="any")


def append_parquet(stream: DataFrame, output: str, checkpoint: str) -> None:
    drain(stream.writeStream.format("parquet").option("path", output)
          .option("checkpointLocation", checkpoint).outputMode("append"))


def missing_by_day(stream: DataFrame, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Running per-day, per-column tallies of rows, real nulls and disguised missing values."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(quoted(c)).alias("v"))
                                for c in columns]))
    long = stream.select(F.to_date(F.col(quoted(time_col))).alias("day"), cells.alias("_c"))
    return long.groupBy("day", F.col("_c.col_name").alias("col_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_c.v").isNull()).alias("n_null"),
        F.count_if(is_disguised_missing(F.col("_c.v"))).alias("n_disguised"))


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("_r"))
    return best.select("_r.*")


def upsert_batches(aggregated: DataFrame, root: str, checkpoint: str, keys: Sequence[str]) -> DataFrame:
    """Keep the newest row per key of an updating stream below ``root``; returns the table once drained."""
    spark = aggregated.sparkSession
    tables = BatchTables(spark, root)
    schema = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in aggregated.schema) + ", batch_id bigint"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        whole = (batch_id + 1) % BATCHES_PER_WHOLE == 0
        if whole:
            rows = _newest(tables.read("rows", schema, before=batch_id).unionByName(rows), keys)
        tables.write(rows, "rows", batch_id, whole=whole)

    drain(aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
          .option("checkpointLocation", checkpoint))
    return _newest(tables.read("rows", schema), keys).drop("batch_id")


_LINE = "file_id bigint, line_no bigint, line string"
_HEADER = "file_id bigint, n_fields int"
_MALFORMED = f"{_LINE}, expected_fields int, actual_fields int"


def quarantine_lines(lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Collect the malformed lines of a line stream below ``root``; returns them once drained.

    A line is judged in the batch in which both it and its file's header have arrived. The
    first header of a file counts. Lines of files without a header wait, and none is reported.
    """
    tables = BatchTables(lines.sparkSession, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        known = tables.read("headers", _HEADER, before=batch_id)
        waiting = tables.read("waiting", _LINE, before=batch_id)
        new = landing.headers(batch).select("file_id", "n_fields").join(known, "file_id", "left_anti")
        whole = (batch_id + 1) % BATCHES_PER_WHOLE == 0
        tables.write(known.unionByName(new) if whole else new, "headers", batch_id, whole=whole)

        heads = broadcast_if_small(tables.read("headers", _HEADER, before=batch_id + 1))
        pending = waiting.unionByName(batch.where("line_no > 0").select("file_id", "line_no", "line"))
        tables.write(pending.join(heads, "file_id", "left_anti"), "waiting", batch_id, whole=True)
        text = landing.strip_cr(F.col("line"))
        malformed = (pending.join(heads, "file_id").where(text != "")
                     .select("file_id", "line_no", "line", F.col("n_fields").alias("expected_fields"),
                             landing.field_count(text).alias("actual_fields"))
                     .where("actual_fields <> expected_fields"))
        tables.write(malformed, "quarantine", batch_id)

    drain(lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return tables.read("quarantine", _MALFORMED)
