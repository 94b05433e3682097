"""Tables that a stream writes one micro-batch at a time, and reads while it runs.

Each batch writes a folder of its own. When a batch is replayed after a failure it gets a
new folder, and only one finished folder per batch counts, so nothing is lost, repeated or
overwritten. A batch can also write the whole table anew; reads then start from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablescrub.session import committed, list_dirs

#: Every so many batches, tables that grow by parts are written as a whole.
BATCHES_PER_WHOLE = 50


class BatchTables:
    """Tables by name below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, df: DataFrame, table: str, batch_id: int, *, whole: bool = False) -> None:
        """Write what a batch adds to a table, or with ``whole`` all that the table now holds."""
        kind = "whole" if whole else "part"
        df.write.parquet(f"{self.root}/{table}/{batch_id:012d}-{kind}-{uuid.uuid4().hex}")

    def read(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        """The table as all batches, or those before ``before``, left it; empty at first."""
        folders: dict[int, str] = {}
        for name in sorted(list_dirs(self.spark, f"{self.root}/{table}")):
            batch_id, kind, _ = name.split("-")
            path = f"{self.root}/{table}/{name}"
            if (before is None or int(batch_id) < before) and committed(self.spark, path):
                if kind == "whole":
                    folders.clear()
                folders[int(batch_id)] = path
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders.values())
