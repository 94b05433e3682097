"""Records of tab-separated files whose quoted values may hold line breaks.

Files are read in splits, by as many tasks as there are. Whether a line begins inside a quoted
value depends on all lines before it, so it is worked out in three steps:

- each line says where it ends, inside or outside of quotes, for both ways it could begin;
- a split does so too, by putting its lines together, and a file's few splits are then followed
  from the start of the file;
- with the start of each split known, lines are joined to records. Splits in which no quoted
  value runs over a line end need no work: their lines are records already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.operators.keys import settled
from tablescrub.session import stored

# Quoted text up to its closing quote; a doubled quote stands for one. Nothing is tried twice, so long lines are safe.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:"{_QUOTED}"[^\t]*+|[^"\t][^\t]*+)?+\t)*+'
_OPENS = rf'\A{_FIELDS}"{_QUOTED}\z'
_STAYS = rf'\A{_QUOTED}(?:"[^\t]*+\t{_FIELDS}"{_QUOTED})?+\z'


def _begins_inside(rows: DataFrame, keys: list[str], order: str, start: Column) -> DataFrame:
    """Add ``inside``: whether a row begins inside quotes, if the first row of its group begins as ``start`` says.

    Rows have ``opens`` and ``stays``: whether they end inside after beginning outside or inside.
    """
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(earlier), F.lit(0))
    # Where both ways end alike, what came before no longer matters.
    fixed = F.last(F.when(F.col("opens") == F.col("stays"), F.struct("opens", "turns")), ignorenulls=True).over(earlier)
    state = F.coalesce(fixed["opens"], start)
    return rows.withColumn("turns", turns).withColumn("inside", state != ((F.col("turns") - F.coalesce(fixed["turns"], F.lit(0))) % 2 == 1)).drop("turns")


def _follow_splits(lines: DataFrame) -> DataFrame:
    """``file, split, begins_inside, plain``: how each split begins, and whether each of its lines is a record."""
    marks = lines.where(F.contains("value", F.lit('"'))).select("file", "split", "at", "opens", "stays")
    ends = F.when(F.col("inside"), F.col("stays")).otherwise(F.col("opens"))
    ways = {}
    for name, start in (("opens", False), ("stays", True)):
        ways[name] = _begins_inside(marks, ["file", "split"], "at", F.lit(start)).withColumn("ends", ends).groupBy("file", "split").agg(
            F.max_by("ends", "at").alias(name), F.max("ends").alias(f"ever_{name}"))
    splits = (lines.select("file", "split").distinct().join(ways["opens"], ["file", "split"], "left").join(ways["stays"], ["file", "split"], "left")
              .select("file", "split", F.coalesce("opens", F.lit(False)).alias("opens"), F.coalesce("stays", F.lit(True)).alias("stays"),
                      F.coalesce("ever_opens", F.lit(False)).alias("broken")))
    return _begins_inside(splits, ["file"], "split", F.lit(False)).select(
        "file", "split", F.col("inside").alias("begins_inside"), (~F.col("inside") & ~F.col("broken")).alias("plain"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, split, at, value``: the records of text files; ``split`` and ``at`` give their order.

    Line breaks inside quoted values are kept, a carriage return before a record's end is not.
    Blank lines between records are left out. A quote that is never closed makes the rest of its
    file one value. The lines are written once to the checkpoint folder.
    """
    value = F.col("value")
    has_quote = F.contains(value, F.lit('"'))
    lines = stored(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), "value",
        (has_quote & value.rlike(_OPENS)).alias("opens"), (~has_quote | value.rlike(_STAYS)).alias("stays")), "lines")
    known = lines.join(settled(_follow_splits(lines)), ["file", "split"])
    whole = known.where("plain").select("file", "split", "at", "value")

    upto = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    parts = (_begins_inside(known.where("NOT plain"), ["file", "split"], "at", F.col("begins_inside"))
             .withColumn("record", F.last(F.when(~F.col("inside"), F.col("at")), ignorenulls=True).over(upto)))
    # Lines before the first record of a split belong to the last record that an earlier split began.
    begun = known.where("plain").groupBy("file", "split").agg(F.max("at").alias("newest")).union(
        parts.groupBy("file", "split").agg(F.max("record").alias("newest")))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    open_records = settled(begun.select("file", "split", F.last("newest", ignorenulls=True).over(before).alias("carried")))
    joined = (parts.join(open_records, ["file", "split"]).groupBy("file", F.coalesce("record", "carried").alias("first"))
              .agg(F.sort_array(F.collect_list(F.struct("split", "at", "value"))).alias("pieces"))
              .select("file", F.col("pieces")[0]["split"].alias("split"), F.col("first").alias("at"), F.array_join("pieces.value", "\n").alias("value")))
    return whole.union(joined).withColumn("value", F.regexp_replace("value", r"\r\z", "")).where("value <> ''")
