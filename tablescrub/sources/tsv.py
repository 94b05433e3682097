"""Headed tab-separated files: reading and writing."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablescrub.operators.keys import quoted, settled
from tablescrub.sources.records import read_records

# Text keeps its white space at the ends. Timestamps are written with microseconds so that a written table reads back unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_OPTIONS = {"sep": "\t", "header": "true", "timestampNTZFormat": TIMESTAMP_FORMAT,
            "timestampFormat": TIMESTAMP_FORMAT, "escape": "\"", "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: Types a column may have, narrowest first, with the form of their values.
_FORMS = {"int": r"[+-]?\d+", "bigint": r"[+-]?\d+", "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity",
          "date": r"\d{4}-\d\d-\d\d", "timestamp": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d.*", "boolean": "(?i)true|false"}


def _parsed(records: DataFrame, schema: StructType) -> DataFrame:
    options = {**_OPTIONS, "header": "false", "multiLine": "true"}
    return records.select(F.from_csv("value", _ddl(schema), options).alias("r")).select("r.*")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema)


def _inferred(texts: DataFrame) -> StructType:
    """The narrowest type that fits every value of each text column; text where there are no values."""
    def fits(column: str, kind: str) -> Column:
        value = F.col(quoted(column))
        return F.every(F.when(value.isNotNull(), value.rlike(rf"\A(?:{_FORMS[kind]})\z") & value.try_cast(kind).isNotNull()))

    found = texts.agg(*[fits(c, kind).alias(f"{i} {kind}") for i, c in enumerate(texts.columns) for kind in _FORMS]).first()
    kinds = [next((kind for kind in _FORMS if found[f"{i} {kind}"]), "string") for i in range(len(texts.columns))]
    return texts.select(*[F.lit(None).cast(kind).alias(c) for c, kind in zip(texts.columns, kinds)]).schema


def read_tsv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headed TSV files; with no schema, types are inferred from all values.

    Quoted values may hold line breaks. Large files are still read by many tasks, see ``records``.
    The first record of each file is its header. Without a schema, all files have the columns of
    the first one, and a folder without any record gives a table without columns.
    """
    records = read_records(spark, path)
    heads = settled(records.groupBy("file").agg(F.min(F.struct("split", "at", "value")).alias("head")).select("file", "head.*"))
    rows = records.join(heads.select("file", F.col("at").alias("head")), "file").where("at <> head")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if schema is None:
        first = heads.orderBy("file").first()
        if first is None:
            return spark.createDataFrame([], StructType())
        names = next(csv.reader(first.value.removeprefix("\ufeff").splitlines(keepends=True), delimiter="\t"))
        schema = _inferred(_parsed(rows, StructType([StructField(n, StringType()) for n in names])))
    return _parsed(rows, schema)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write a headed TSV folder. ``single_file`` asks for one part (one task); off by default."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_OPTIONS).csv(path)
