"""Single-column outlier detectors built on the adaptive fence.

* ``length_outliers``: unusually short or long text, by length in code points.
* ``frequency_outliers``: rows whose value is unusually rare. Each row carries its
  value's count, so quartiles and the 2% are weighted by rows, not by values.
* ``histogram_outliers``: rows in unusually sparse bins of an equal-width histogram.

All take optional group keys (``col_name`` for an unpivoted table, or any
grouping), so many columns run as one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.numeric import nan_to_null
from tablescrub.functions.text import as_col, code_point_length
from tablescrub.operators.fences import adaptive_fence
from tablescrub.operators.keys import join_on_keys, quoted, settled, with_group_keys
from tablescrub.session import stored

BINS = 50


def attach_frequency(df: DataFrame, column: str, *, keys: Sequence[str] = (),
                     count_col: str = "n_same", weight: str | None = None) -> DataFrame:
    """Inner-join each row to the number of rows sharing its exact value (nulls drop out).

    An aggregate and a join rather than a window: a window would send a hot value's
    rows to a single task, while the aggregate combines them map-side. Up to a bound, the
    counts are broadcast, so rows do not meet on hot values either; beyond it, adaptive
    execution splits them. Each row counts ``weight`` times where that column is named.
    """
    counts = _value_counts(df, column, keys, count_col, weight)
    return join_on_keys(df.where(F.col(quoted(column)).isNotNull()), settled(counts), [*keys, column])


def _value_counts(df: DataFrame, column: str, keys: Sequence[str], count_col: str, weight: str | None) -> DataFrame:
    return (df.where(F.col(quoted(column)).isNotNull()).groupBy(*[quoted(k) for k in [*keys, column]])
            .agg(F.sum(F.col(quoted(weight)) if weight else F.lit(1)).alias(count_col)))


def length_outliers(df: DataFrame, column: str, *, keys: Sequence[str] = (),
                    length_col: str = "length") -> DataFrame:
    """Rows whose text length is outside the adaptive fence; adds ``length`` and ``t``."""
    with_len = df.withColumn(length_col, code_point_length(F.col(quoted(column))))
    return adaptive_fence(with_len, F.col(quoted(length_col)), keys=keys, few_values=True)


def frequency_outliers(df: DataFrame, column: str, *, keys: Sequence[str] = (),
                       count_col: str = "n_same", weight: str | None = None) -> DataFrame:
    """Rows whose value is unusually rare (lower side of the fence on row-weighted counts).

    The fence is worked out on the counts, of which each stands for as many rows, so rows
    are joined to the rare values only.
    """
    counts = stored(_value_counts(df, column, keys, count_col, weight), "value_counts")
    rare = adaptive_fence(counts, F.col(quoted(count_col)), keys=keys, side="left", weight=count_col, few_values=True)
    return join_on_keys(df.where(F.col(quoted(column)).isNotNull()), settled(rare), [*keys, column])


def bin_expression(x: Column, lo: Column, hi: Column, bins: int = BINS) -> Column:
    """Equal-width bin number from 0: the last bin is closed, a constant column is one bin."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / width).cast("int")
    return (F.when(x.isNull(), F.lit(None).cast("int"))
            .when(hi == lo, F.lit(0))
            .when(x >= hi, F.lit(bins - 1))
            .otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))))


def equal_width_bins(df: DataFrame, value: str | Column, *, keys: Sequence[str] = (),
                     bins: int = BINS, bin_col: str = "bin") -> DataFrame:
    """Add ``bin``: ``bins`` equal-width bins from the group's min to max (NaN as null).

    Min and max come from one grouped aggregate joined back on the keys.
    """
    user_keys = list(keys)
    data, gkeys = with_group_keys(df.withColumn("_bx", nan_to_null(as_col(value))), user_keys)
    ranges = data.groupBy(*[quoted(k) for k in gkeys]).agg(
        F.min("_bx").alias("_blo"), F.max("_bx").alias("_bhi"))
    out = join_on_keys(data, settled(ranges), gkeys, "left").withColumn(
        bin_col, bin_expression(F.col("_bx"), F.col("_blo"), F.col("_bhi"), bins))
    out = out.drop("_bx", "_blo", "_bhi")
    if not user_keys:
        out = out.drop(gkeys[0])
    return out


def histogram_outliers(df: DataFrame, value: str | Column, *, keys: Sequence[str] = (),
                       bins: int = BINS, bin_col: str = "bin",
                       count_col: str = "n_same", weight: str | None = None) -> DataFrame:
    """Rows in unusually sparse bins; rows without a value play no part."""
    binned = equal_width_bins(df, value, keys=keys, bins=bins, bin_col=bin_col)
    return frequency_outliers(binned, bin_col, keys=keys, count_col=count_col, weight=weight)
