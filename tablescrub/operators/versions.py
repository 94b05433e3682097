"""Keeping the latest version of each record, and merging deliveries into a current table.

``latest_versions`` is one aggregate: ``max_by`` over the whole row, ordered by the
version column, is combined map-side, so a record delivered many times costs one
row per partition before the shuffle.

``VersionedTable`` is a current table stored as numbered Parquet snapshots in a
folder. A merge writes the next snapshot; readers always read the newest snapshot
whose write committed (its ``_SUCCESS`` marker exists), so the table stays readable
while a merge runs, and a merge that dies half-way leaves the previous snapshot
current.
Merging is idempotent (the same delivery twice changes nothing) and independent
of order and batching, since it keeps the row with the greatest version per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.operators.keys import quoted
from tablescrub.session import committed, list_dirs


def latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (ties: any of the equal rows)."""
    cols = df.columns
    row = F.struct(*[F.col(quoted(c)) for c in cols])
    best = df.groupBy(*[quoted(k) for k in keys]).agg(F.max_by(row, F.col(quoted(version))).alias("_row"))
    return best.select(*[F.col("_row")[c].alias(c) for c in cols])


class VersionedTable:
    """A current table of latest versions, merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], version: str):
        self.spark, self.path, self.keys, self.version = spark, path.rstrip("/"), list(keys), version

    def current_snapshot(self) -> int | None:
        """The newest snapshot whose write was committed."""
        snaps = [int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self.path)
                 if d.startswith("snapshot=") and d.split("=", 1)[1].isdigit()]
        done = [n for n in snaps if committed(self.spark, f"{self.path}/snapshot={n}")]
        return max(done) if done else None

    def read(self) -> DataFrame | None:
        snap = self.current_snapshot()
        if snap is None:
            return None
        return self.spark.read.parquet(f"{self.path}/snapshot={snap}")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a delivery: a row replaces the current one only with a later version."""
        current = self.read()
        combined = batch if current is None else current.unionByName(batch.select(*current.columns))
        merged = latest_versions(combined, self.keys, self.version)
        known = [int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self.path)
                 if d.startswith("snapshot=") and d.split("=", 1)[1].isdigit()]
        snap = max(known, default=0) + 1
        merged.write.parquet(f"{self.path}/snapshot={snap}")
        return self.read()
