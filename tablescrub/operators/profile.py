"""Column profiles: counts, ranges, distinct values and missing-value tallies.

Wide profiles unpivot the columns to ``(col_name, value)`` and aggregate once,
so the cost does not grow with one job per column; partial aggregation collapses
repeated values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescrub.functions.numeric import nan_to_null
from tablescrub.functions.text import MISSING_TOKENS, is_disguised_missing, trim_spaces
from tablescrub.operators.keys import quoted

# Columns whose estimated distinct count falls below this are counted exactly as well.
EXACT_BELOW = 1000


def _positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                           "col_name string, _pos int")


def long_text(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot columns to ``(ids..., col_name, value)`` with values as text."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.col(quoted(c)).cast("string").alias("value"))
        for c in columns]))
    return (df.select(*[F.col(quoted(i)) for i in ids], cells.alias("_c"))
            .select(*[F.col(quoted(i)) for i in ids], "_c.col_name", "_c.value"))


def value_counts(df: DataFrame, column: str, count_col: str = "n_rows") -> DataFrame:
    """Rows per distinct value, null forming its own row."""
    return df.groupBy(quoted(column)).agg(F.count(F.lit(1)).alias(count_col))


def numeric_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``n_rows, n_values, min_value, max_value`` (NaN is not a value)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        x = nan_to_null(F.col(quoted(c)))
        aggs += [F.count(x).alias(f"_v{i}"), F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.lit(i).alias("_pos"), F.col(f"_v{i}").alias("n_values"),
                 F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
        for i, c in enumerate(columns)]))
    return (df.agg(*aggs).select(F.col("_n").alias("n_rows"), cells.alias("_c"))
            .orderBy("_c._pos")
            .select("_c.col_name", F.col("n_rows").cast("long"),
                    F.col("_c.n_values").cast("long").alias("n_values"),
                    "_c.min_value", "_c.max_value"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``n_distinct``, the exact number of distinct values, null counting as one."""
    per_value = long_text(df, columns).groupBy("col_name", "value").agg(F.lit(1).alias("_one"))
    counts = per_value.groupBy("col_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return (_positions(df, columns).join(counts, "col_name", "left").orderBy("_pos")
            .select("col_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, *,
                           rsd: float = 0.01, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per column: ``approx_distinct``, the distinct non-null values, estimated by HyperLogLog++.

    One aggregate estimates every column. Columns estimated below ``exact_below``
    are then counted exactly in a second, cheap aggregate, so small counts are exact.
    """
    cols = list(columns) if columns is not None else df.columns
    est = df.agg(*[F.approx_count_distinct(F.col(quoted(c)), rsd).alias(f"_e{i}")
                   for i, c in enumerate(cols)]).collect()[0]
    estimates = {c: int(est[f"_e{i}"]) for i, c in enumerate(cols)}
    small = [c for c in cols if estimates[c] < exact_below]
    exact: dict[str, int] = {}
    if small:
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("col_name"), F.col(quoted(c)).cast("string").alias("value"))
            for c in small]))
        exact_df = (df.select(cells.alias("_c")).select("_c.col_name", "_c.value")
                    .where(F.col("value").isNotNull())
                    .groupBy("col_name", "value").agg(F.lit(1).alias("_one"))
                    .groupBy("col_name").count())
        exact = {r["col_name"]: int(r["count"]) for r in exact_df.collect()}
        exact.update({c: exact.get(c, 0) for c in small})
    rows = [(c, exact.get(c, estimates[c])) for c in cols]
    return df.sparkSession.createDataFrame(rows, "col_name string, approx_distinct bigint")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and distinct non-null value: ``n_rows`` and its 1-based sorted ``ordinal``.

    Meant for categorical columns: the ordinal window is partitioned by column.
    Text sorts by Unicode code point (Spark compares UTF-8 bytes).
    """
    counts = (long_text(df, columns).where(F.col("value").isNotNull())
              .groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy("col_name").orderBy("value")
    return counts.select("col_name", "value", "n_rows",
                         F.row_number().over(w).cast("int").alias("ordinal"))


def disguised_null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: ``n_rows, n_null, n_disguised, n_distinct_clean``."""
    long = long_text(df, columns)
    tallies = long.groupBy("col_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(is_disguised_missing(F.col("value"))).alias("n_disguised"))
    clean = trim_spaces(F.col("value"))
    distinct_clean = (long.where(F.col("value").isNotNull() & ~is_disguised_missing(F.col("value")))
                      .select("col_name", clean.alias("v")).groupBy("col_name", "v")
                      .agg(F.lit(1).alias("_one")).groupBy("col_name")
                      .agg(F.count(F.lit(1)).alias("n_distinct_clean")))
    return (_positions(df, columns).join(tallies, "col_name", "left")
            .join(distinct_clean, "col_name", "left").orderBy("_pos")
            .select("col_name", F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
                    F.col("n_disguised").cast("long"),
                    F.coalesce("n_distinct_clean", F.lit(0)).cast("long").alias("n_distinct_clean")))


def head_sample(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a repeatable preview (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(quoted(c)) for c in order_by]).limit(n)


__all__ = ["MISSING_TOKENS", "value_counts", "numeric_range", "distinct_counts",
           "approx_distinct_counts", "distinct_values", "disguised_null_profile", "head_sample",
           "long_text"]
