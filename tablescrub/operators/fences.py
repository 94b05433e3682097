"""Interquartile-range fences: fixed, adaptive and grouped (Tukey 1977).

The adaptive fence widens its multiplier t over 1.5, 2.0, ..., 10.0 and keeps the
first that leaves at most 2% of the rows outside; when none does, t is 10.0, so 2%
is a target and not a cap. At multiplier t a value x is outside when
``x < q1 - t*iqr`` or ``x > q3 + t*iqr``, strictly (only the first test with
``side='left'``). Quartiles are the values at ranks ``ceil(m/4)`` and
``ceil(3m/4)`` among the m non-null, non-NaN values; the 2% is taken of N, all
rows of the group, nulls included.

Every multiplier is counted in one grouped aggregate, so a fence costs a fixed
number of passes whatever t ends up being. Fence tables hold one row per group and are worked
out before the rows are joined to them, so that they are broadcast unless there are
very many groups, and rows are not shuffled on a few hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.numeric import nan_to_null
from tablescrub.functions.text import as_col
from tablescrub.operators.keys import join_on_keys, quoted, settled, with_group_keys
from tablescrub.operators.quantiles import approx_quantiles, exact_quantiles

# The multipliers tried by the adaptive fence, in order: 1.5, 2.0, ..., 10.0.
MULTIPLIERS = tuple(1.5 + 0.5 * i for i in range(18))
MAX_SHARE = 0.02
SIDES = ("both", "left")


def _outside(x: Column, q1: Column, q3: Column, t: Column | float, side: str) -> Column:
    t = F.lit(t) if isinstance(t, float) else t
    iqr = q3 - q1
    low = x < q1 - t * iqr
    if side == "left":
        return low
    return low | (x > q3 + t * iqr)


def _check_side(side: str) -> None:
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")


def quartiles(values: DataFrame, x: str, keys: Sequence[str] = (), *, exact: bool = True,
              accuracy: int = 10000, weight: str | None = None) -> DataFrame:
    """Per group: ``n_values``, ``q1`` and ``q3`` of the double column ``x``."""
    if exact:
        q = exact_quantiles(values, x, keys, (0.25, 0.75), weight=weight)
    else:
        q = approx_quantiles(values, x, keys, (0.25, 0.75), accuracy=accuracy)
    return q.select(*[F.col(quoted(k)) for k in keys], "n_values",
                    F.col("q0").alias("q1"), F.col("q1").alias("q3"))


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to ``(ids..., col_name, x)`` with NaN as null."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("col_name"), nan_to_null(F.col(quoted(c))).alias("x"))
        for c in columns]))
    return (df.select(*[F.col(quoted(i)) for i in ids], cells.alias("_cell"))
            .select(*[F.col(quoted(i)) for i in ids], "_cell.col_name", "_cell.x"))


def quartile_fences(df: DataFrame, columns: Sequence[str], multiplier: float = 1.5, *,
                    exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per column: ``col_name, n_values, q1, q3, iqr, lower_fence, upper_fence``.

    All columns are unpivoted and handled as groups of one job, not one job each.
    """
    spark = df.sparkSession
    q = quartiles(long_values(df, columns), "x", ["col_name"], exact=exact, accuracy=accuracy)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "col_name string, _pos int")
    out = names.join(q, "col_name", "left")
    iqr = F.col("q3") - F.col("q1")
    return out.orderBy("_pos").select(
        "col_name", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(multiplier) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(multiplier) * iqr).alias("upper_fence"))


def fence_table(values: DataFrame, x: str, keys: Sequence[str] = (), *, side: str = "both",
                multipliers: Sequence[float] = MULTIPLIERS, max_share: float = MAX_SHARE,
                exact: bool = True, accuracy: int = 10000, weight: str | None = None,
                few_values: bool = False) -> DataFrame:
    """Per group: ``n_rows, n_values, q1, q3, t, n_outside`` of the adaptive fence.

    ``values`` holds the keys and the double column ``x`` (null for missing); every
    row counts in ``n_rows``, ``weight`` times where that column is named. Groups without
    values are absent. With ``few_values``, for lengths, counts and the like, one pass tallies
    the values, and the fence is worked out on their tally.
    """
    _check_side(side)
    user_keys = list(keys)
    values, keys = with_group_keys(values, user_keys)
    names = [quoted(k) for k in keys]
    times = "_n" if weight else "1"
    narrow = values.select(*names, nan_to_null(F.col(quoted(x))).alias("_x"), *([F.col(quoted(weight)).alias("_n")] if weight else []))
    if few_values:
        narrow, weight, times = settled(narrow.groupBy(*names, "_x").agg(F.expr(f"sum({times})").alias("_n"))), "_n", "_n"
    q = quartiles(narrow, "_x", keys, exact=exact, accuracy=accuracy, weight="_n" if weight else None)
    last = len(multipliers) - 1
    inside = [f"_x >= q1 - {float(t)!r}D * (q3 - q1)" + (f" AND _x <= q3 + {float(t)!r}D * (q3 - q1)" if side == "both" else "")
              for t in multipliers]
    # A value inside one fence is inside all wider ones, so each row counts once, at the narrowest that holds it.
    held_by = "CASE WHEN _x IS NULL THEN 0 " + " ".join(f"WHEN {test} THEN {i}" for i, test in enumerate(inside)) + f" ELSE {last + 1} END"
    facts = ["n_values", "q1", "q3"]
    levels = join_on_keys(narrow, settled(q), keys).selectExpr(*names, *facts, *([times] if weight else []), f"{held_by} AS _level").groupBy(
        *names, "_level").agg(F.expr(f"sum({times})").alias("_rows"), *[F.first(c).alias(c) for c in facts])
    counts = levels.groupBy(*names).agg(
        F.expr("sum(_rows)").alias("n_rows"), *[F.first(c).alias(c) for c in facts],
        *[F.expr(f"coalesce(sum(CASE WHEN _level > {i} THEN _rows END), 0)").alias(f"_c{i}") for i in range(last + 1)])
    share = Fraction(max_share).limit_denominator(1_000_000)
    pick = lambda results: F.expr("CASE " + " ".join(
        f"WHEN _c{i} * {share.denominator} <= n_rows * {share.numerator} THEN {r}" for i, r in enumerate(results)) + f" ELSE {results[last]} END")
    out = counts.select(*names, "n_rows", "n_values", "q1", "q3", pick([f"{float(t)!r}D" for t in multipliers]).alias("t"),
                        pick([f"_c{i}" for i in range(last + 1)]).alias("n_outside"))
    return out if user_keys else out.drop(keys[0])


def adaptive_fence(df: DataFrame, value: str | Column, *, keys: Sequence[str] = (),
                   side: str = "both", multipliers: Sequence[float] = MULTIPLIERS,
                   max_share: float = MAX_SHARE, exact: bool = True,
                   accuracy: int = 10000, weight: str | None = None, few_values: bool = False) -> DataFrame:
    """The rows of ``df`` outside their group's adaptive fence, with the chosen ``t``.

    ``value`` is a column name or expression; NaN counts as null. Each row counts ``weight``
    times where that column is named. ``few_values`` is for values that repeat much, as in
    ``fence_table``. Returns all columns of ``df`` plus ``t``.
    """
    user_keys = list(keys)
    data, gkeys = with_group_keys(df.withColumn("_fx", nan_to_null(as_col(value))), user_keys)
    fences = fence_table(data, "_fx", gkeys, side=side, multipliers=multipliers,
                         max_share=max_share, exact=exact, accuracy=accuracy, weight=weight, few_values=few_values)
    out = (join_on_keys(data, settled(fences.select(*[quoted(k) for k in gkeys], "q1", "q3", "t")), gkeys)
           .where(_outside(F.col("_fx"), F.col("q1"), F.col("q3"), F.col("t"), side))
           .drop("_fx", "q1", "q3"))
    if not user_keys:
        out = out.drop(gkeys[0])
    return out


def flag_outside(df: DataFrame, value: str, *, keys: Sequence[str], flag_col: str = "is_outlier") -> DataFrame:
    """All rows of ``df``, marked where ``value`` is outside the adaptive fence of its group."""
    fences = fence_table(df, value, keys).select(*[quoted(k) for k in keys], "q1", "q3", "t")
    outside = _outside(F.col(quoted(value)), F.col("q1"), F.col("q3"), F.col("t"), "both")
    return (join_on_keys(df, settled(fences), keys, "left")
            .withColumn(flag_col, F.coalesce(outside, F.lit(False))).drop("q1", "q3", "t"))


def fixed_fence(df: DataFrame, value: str | Column, multiplier: float = 2.0, *,
                keys: Sequence[str] = (), side: str = "both", exact: bool = True) -> DataFrame:
    """The rows of ``df`` beyond ``multiplier`` IQRs of their group's quartiles."""
    _check_side(side)
    user_keys = list(keys)
    data, gkeys = with_group_keys(df.withColumn("_fx", nan_to_null(as_col(value))), user_keys)
    q = quartiles(data.select(*[quoted(k) for k in gkeys], "_fx"), "_fx", gkeys, exact=exact)
    out = (join_on_keys(data, settled(q.drop("n_values")), gkeys)
           .where(_outside(F.col("_fx"), F.col("q1"), F.col("q3"), float(multiplier), side))
           .drop("_fx", "q1", "q3"))
    if not user_keys:
        out = out.drop(gkeys[0])
    return out


def iqr_flags(df: DataFrame, columns: Sequence[str], multiplier: float = 1.5, *,
              ids: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """``ids`` plus ``<col>_o`` for each column: outside its 1.5 IQR fence (null for null or NaN).

    The fence table has one row per column, a bound set by the schema, so it is
    collected and the flags are one projection of the input with no shuffle.
    """
    fences = {r["col_name"]: r for r in
              quartile_fences(df, columns, multiplier, exact=exact).collect()}
    flags = []
    for c in columns:
        f = fences[c]
        x = nan_to_null(F.col(quoted(c)))
        if f["q1"] is None:
            flag = F.lit(None).cast("boolean")
        else:
            flag = F.when(x.isNotNull(), _outside(x, F.lit(f["q1"]), F.lit(f["q3"]),
                                                  float(multiplier), "both"))
        flags.append(flag.alias(f"{c}_o"))
    return df.select(*[F.col(quoted(i)) for i in ids], *flags)
