"""Intermediate tables of multi-step corpus jobs.

A step that several later steps read is written once to the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs the tasks it ran and nothing that
was already written. The shuffle files of a finished step are released at once.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tablescrub.session import work_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def _released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends inside the block."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


class Workspace:
    """A fresh folder for one run; ``keep`` writes a table there and ``drop`` deletes it."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = work_folder(spark, purpose)
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, written as Parquet under ``name`` and read back."""
        path = f"{self._root}/{name}"
        with _released_shuffles(self._spark):
            df.write.parquet(path)
        self._made.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this workspace wrote and no later step reads."""
        if name not in self._made:
            raise ValueError(f"{name} was not written by this run")
        self._made.remove(name)
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        path.getFileSystem(conf).delete(path, True)
