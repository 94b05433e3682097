"""The scrub of a whole table, and outputs that take the place of earlier ones."""

import random

import numpy as np
from pyspark.sql import functions as F
from tablescrub.session import latest_output, new_output


def _rows(n=600):
    """A measure with one wild value, and two with three groups of rows and a row between them."""
    rnd = random.Random(2)
    rows = []
    for i in range(n):
        rows.append((i, rnd.gauss(100, 10), 1000 * (i % 3) + rnd.gauss(0, 10), 500 * (i % 3) + rnd.gauss(0, 5), "kept"))
    return rows + [(9000, 5000.0, 1000.0, 500.0, "wild"), (9001, 100.0, 1300.0, 650.0, "apart"), (9002, 100.0, 0.0, 0.0, " N/A ")]


def test_last_finished_output_counts(spark, scratch):
    spark.conf.set("spark.tablescrub.stateDir", scratch)
    try:
        assert latest_output(spark, "job", "/tables") is None
        for n in (1, 2):
            spark.range(n).write.parquet(new_output(spark, "job", "/tables"))
        failed = new_output(spark, "job", "/tables")
        spark.range(3).select(F.col("id")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(failed)
        assert spark.read.parquet(latest_output(spark, "job", "/tables")).count() == 2
        assert latest_output(spark, "job", "/other") is None
    finally:
        spark.conf.unset("spark.tablescrub.stateDir")
