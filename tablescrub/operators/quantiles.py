"""Exact and approximate quantiles per group.

Exact quantiles here are order statistics: the value at ascending rank
``ceil(p * m)`` among the ``m`` non-null values of a group, never interpolated.

Spark's ``percentile_disc`` keeps every distinct value of a group in memory,
which does not survive a continuous column of billions of rows. Ranks are found
by radix selection instead. Every double has a 64-bit number of the same order,
made of its sign, exponent and fraction. Values are counted by the first digit of
that number, which tells in which digit a rank falls; then by the second digit
among the values that share the first; then one by one. If no digit of a pass holds
more than ``WINDOW_ROWS`` values, the next pass counts them one by one at once. So there
are two or three passes, whatever the values and however many of them are equal.

Each pass is a partial aggregate, and running totals go over the digits met, so a
hot group or value costs no more than others. A pass leaves one row for each group
and rank, which the next pass broadcasts if they are few.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescrub.operators.keys import join_on_keys, quoted, settled, with_group_keys

#: Bits below the first digit, and below the second one.
BELOW = (42, 21)
WINDOW_ROWS = 100_000
_FRACTION = 1 << 52
#: The smallest double above 0, the smallest one with full precision, and the largest one.
_LEAST, _LEAST_NORMAL, _MOST = 2.0 ** -1074, 2.0 ** -1022, sys.float_info.max


def with_order_bits(values: DataFrame, x: str, bits: str) -> DataFrame:
    """Add ``bits``, a 64-bit number that orders as the double ``x`` does; ``x`` is not NaN.

    It has the sign of ``x``, 11 bits of exponent and 52 bits of fraction; the tiniest doubles
    have exponent 0. Steps are columns of their own, so that none is computed twice.
    """
    v = quoted(x)
    return (values.selectExpr("*", f"least(greatest(abs({v}), {_LEAST_NORMAL!r}D), {_MOST!r}D) AS _normal")
            .selectExpr("*", "floor(log2(_normal)) AS _near")
            # The logarithm may be rounded to a neighbouring power of two.
            .selectExpr("*", "_near + CASE WHEN _normal < pow(2D, _near) THEN -1 WHEN _normal / 2 >= pow(2D, _near) THEN 1 ELSE 0 END AS _power")
            .selectExpr("*", f"""CASE WHEN abs({v}) < {_LEAST_NORMAL!r}D THEN CAST(least(abs({v}), {_LEAST_NORMAL!r}D) / {_LEAST!r}D AS bigint)
                WHEN abs({v}) > {_MOST!r}D THEN 2047 * {_FRACTION}
                ELSE (_power + 1023) * {_FRACTION} + CAST((_normal / pow(2D, _power) - 1) * {_FRACTION} AS bigint) END AS _size""")
            .selectExpr("*", f"CASE WHEN {v} < 0 THEN -_size ELSE _size END AS {bits}").drop("_normal", "_near", "_power", "_size"))


def _with_ranks(counts: DataFrame, keys: Sequence[str], of: str) -> DataFrame:
    """``counts`` of values per ``of``, with the number of values ``_before`` it."""
    order = Window.partitionBy(*map(quoted, keys)).orderBy(of).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("_before", F.sum("_c").over(order) - F.col("_c"))


def exact_quantiles(values: DataFrame, x: str, keys: Sequence[str] = (),
                    probs: Sequence[float] = (0.25, 0.75), *, weight: str | None = None,
                    window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Per group: ``n_values`` and ``q0, q1, ...``, the values at ranks ``ceil(p * m)``.

    ``values`` holds the key columns and the double column ``x``; nulls and NaN in ``x`` are
    ignored and groups without values are absent from the result. With ``weight``, each row
    stands for that many equal values (a whole number, at least 1).
    """
    user_keys = list(keys)
    values, keys = with_group_keys(values, user_keys)
    key_list = ", ".join(map(quoted, keys))
    base = values.selectExpr(*map(quoted, keys), f"CAST({quoted(x)} AS double) AS _x", f"CAST({quoted(weight) if weight else 1} AS bigint) AS _w")
    base = with_order_bits(base.where("_x IS NOT NULL AND NOT isnan(_x)"), "_x", "_bits")

    counts = base.groupBy(*map(quoted, keys), F.expr(f"shiftright(_bits, {BELOW[0]})").alias("_d")).agg(F.sum("_w").alias("_c"))
    ranks = ", ".join(f"struct({i} AS _tid, greatest(1, CAST(ceil({float(p)!r}D * _m) AS bigint)) AS _r)" for i, p in enumerate(probs))
    state = settled(_with_ranks(counts, keys, "_d").withColumn("_m", F.expr(f"sum(_c) OVER (PARTITION BY {key_list})"))
                    .selectExpr("*", f"inline(array({ranks}))").where("_r > _before AND _r <= _before + _c")
                    .selectExpr(*map(quoted, keys), "_tid", "_m", "_d", "_c AS _held", "_r - _before AS _r"))
    targets = [*keys, "_tid"]
    below = BELOW[0]
    if state.where(F.col("_held") > window_rows).limit(1).count():
        counts = (join_on_keys(base, state, keys).where(f"shiftright(_bits, {below}) <=> _d")
                  .groupBy(*map(quoted, targets), "_m", "_r", F.expr(f"shiftright(_bits, {BELOW[1]})").alias("_d")).agg(F.sum("_w").alias("_c")))
        state = settled(_with_ranks(counts, targets, "_d").where("_r > _before AND _r <= _before + _c")
                        .selectExpr(*map(quoted, targets), "_m", "_d", "_r - _before AS _r"))
        below = BELOW[1]
    counts = (join_on_keys(base, state, keys).where(f"shiftright(_bits, {below}) <=> _d")
              .groupBy(*map(quoted, targets), "_m", "_r", "_x").agg(F.sum("_w").alias("_c")))
    picked = [F.expr(f"max(CASE WHEN _tid = {i} THEN _x END)").alias(f"q{i}") for i in range(len(probs))]
    result = (_with_ranks(counts, targets, "_x").where("_r > _before AND _r <= _before + _c")
              .groupBy(*map(quoted, keys)).agg(F.first("_m").alias("n_values"), *picked))
    return result if user_keys else result.drop(keys[0])


def approx_quantiles(values: DataFrame, x: str, keys: Sequence[str] = (),
                     probs: Sequence[float] = (0.25, 0.75), *,
                     accuracy: int = 10000) -> DataFrame:
    """Per group: ``n_values`` and observed values ``q0, q1, ...`` within ``1/accuracy`` rank error.

    One pass with ``percentile_approx``: partial sketches are merged map-side, so a hot
    group costs a sketch, not a sort.
    """
    kcols = [F.col(quoted(k)) for k in keys]
    agg = (values.where(F.col(quoted(x)).isNotNull()).groupBy(*kcols)
           .agg(F.count(F.lit(1)).alias("n_values"),
                F.percentile_approx(F.col(quoted(x)).cast("double"), list(probs), accuracy).alias("_qs")))
    return agg.select(*kcols, "n_values",
                      *[F.col("_qs")[i].alias(f"q{i}") for i in range(len(probs))])
