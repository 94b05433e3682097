"""Helpers for joining on grouping keys where null forms its own group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.session import checkpoint_root

ALL_ROWS_KEY = "_all_rows"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_group_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return the frame and its key list; with no keys, one constant key stands for all rows."""
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn(ALL_ROWS_KEY, F.lit(0)), [ALL_ROWS_KEY]


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with null equal to null; the right side's keys are dropped.

    Spark plans null-safe equality as an ordinary equi-join key, so this is a hash or
    sort-merge join. With only the constant key there is no key left to join on. The right
    side then holds the parameters of the one group that is the whole table, a few rows at
    most, and is broadcast, so that large tables never meet in a Cartesian product.
    """
    keys = list(keys)
    if keys == [ALL_ROWS_KEY]:
        right = F.broadcast(right)
    renamed = {k: f"_rk{i}" for i, k in enumerate(keys)}
    right = right.select(*[F.col(quoted(c)).alias(renamed.get(c, c)) for c in right.columns])
    cond = [left[quoted(k)].eqNullSafe(right[renamed[k]]) for k in keys]
    return left.join(right, cond, how).drop(*renamed.values())


BROADCAST_MAX_ROWS = 100_000


def settled(df: DataFrame) -> DataFrame:
    """A table of parameters, such as one row per group, worked out once.

    Up to ``BROADCAST_MAX_ROWS`` rows it becomes a literal table, marked for broadcast. A
    larger one is checkpointed and joined by a shuffle.
    """
    spark = df.sparkSession
    # One partition: a bare limit would be taken partition by partition, in a job for each.
    rows = df.limit(BROADCAST_MAX_ROWS + 1).repartition(1).toArrow()
    if rows.num_rows <= BROADCAST_MAX_ROWS:
        return F.broadcast(spark.createDataFrame(rows, df.schema))
    checkpoint_root(spark)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       n_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else for a shuffle join.

    Per-group parameter tables (fences, fits, centres) have one row per group, and the
    number of groups grows with the data. Past the bound Spark must not choose a broadcast
    either: it goes by the size of compressed files, and the table built from them on the
    driver can be many times larger. ``n_rows`` skips the count when the caller already
    knows it, or a bound of it.
    """
    n = n_rows if n_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")
