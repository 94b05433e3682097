"""Tallies: how often each value stands in each numeric column.

A tally is an exact summary that all detectors of single columns can read instead of the
rows. Tallies of two tables add up to that of both, and taking away the tally of removed
rows leaves that of the others, without another pass over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.operators.keys import settled


def tally(long: DataFrame) -> DataFrame:
    """``col_name, x, n``: the rows of each value. Missing values are tallied as one null."""
    return long.groupBy("col_name", "x").agg(F.count("*").alias("n"))


def add(first: DataFrame, second: DataFrame) -> DataFrame:
    """The tally of the rows of both."""
    return first.unionByName(second).groupBy("col_name", "x").agg(F.sum("n").alias("n")).where("n > 0")


def take_away(all_rows: DataFrame, removed: DataFrame) -> DataFrame:
    """The tally of what is left of ``all_rows`` without the rows tallied in ``removed``."""
    return add(all_rows, removed.withColumn("n", -F.col("n")))


def findings_of_values(long: DataFrame, flagged: DataFrame, rid: str) -> DataFrame:
    """``rid, col_name, method, score`` for each row that holds a flagged value of its column."""
    return long.join(settled(flagged), ["col_name", "x"]).select(F.col(rid).cast("long").alias("rid"), "col_name", "method", "score")
