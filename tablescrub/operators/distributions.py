"""Fitting Gaussian, beta and gamma distributions, and flagging values in their tails.

The fit needs no rows on the driver. Support is fixed at ``lo = min - pad`` and
``hi = max + pad`` with ``pad = 1e-6 * (max - min)``; then n, the mean, the
population variance, ``sum(ln(x - lo))`` and ``sum(ln(hi - x))`` determine every
likelihood. These come from two grouped aggregates (one for the range, one for
the log sums), so any number of columns or groups is fitted in two passes.

* Gaussian: mean and population standard deviation (the exact maximum likelihood).
* Gamma with location ``lo``: the shape solves ``ln a - digamma(a) = ln(mean y) - mean(ln y)``
  by Newton steps; ``method='moments'`` uses ``mean^2 / var`` instead.
* Beta on ``[lo, hi]``: both shapes by Newton steps on the digamma equations,
  started from the method of moments (``method='moments'`` stops there).

The family with the highest log-likelihood wins (ties in the order Gaussian, beta,
gamma), and values strictly outside its 1% and 99% quantiles are flagged.

``free_distribution_outliers`` also fits where the support begins and ends, on binned values.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.functions import special
from tablescrub.functions.numeric import finite_or_null
from tablescrub.functions.text import as_col
from tablescrub.operators.fences import long_values
from tablescrub.operators.keys import broadcast_if_small, join_on_keys, quoted, settled, with_group_keys

FAMILIES = ("normal", "beta", "gamma")
LOWER_P, UPPER_P = 0.01, 0.99
PAD = 1e-6

FIT_SCHEMA = ("family string, loc double, scale double, shape_a double, shape_b double, "
              "log_likelihood double, n bigint")


def _fit_gamma(n, mean_y, mean_log_y, var, method):
    if mean_y <= 0 or var <= 0:
        return None
    a = mean_y * mean_y / var
    if method == "mle":
        s = math.log(mean_y) - mean_log_y
        if s > 0:
            a = (3 - s + math.sqrt((s - 3) ** 2 + 24 * s)) / (12 * s)
            for _ in range(100):
                step = (math.log(a) - special.digamma(a) - s) / (1 / a - special.trigamma(a))
                a_new = a - step
                if a_new <= 0:
                    a_new = a / 2
                if abs(a_new - a) <= 1e-12 * a:
                    a = a_new
                    break
                a = a_new
    theta = mean_y / a
    ll = (a - 1) * n * mean_log_y - n * mean_y / theta - n * math.lgamma(a) - n * a * math.log(theta)
    return a, theta, ll


def _fit_beta(n, mean_u, var_u, g1, g2, method):
    if not (0 < mean_u < 1) or var_u <= 0:
        return None
    common = mean_u * (1 - mean_u) / var_u - 1
    if common <= 0:
        return None
    a, b = mean_u * common, (1 - mean_u) * common
    if method == "mle":
        for _ in range(200):
            dab = special.digamma(a + b)
            f1 = special.digamma(a) - dab - g1
            f2 = special.digamma(b) - dab - g2
            tab = special.trigamma(a + b)
            j11, j12 = special.trigamma(a) - tab, -tab
            j21, j22 = -tab, special.trigamma(b) - tab
            det = j11 * j22 - j12 * j21
            if det == 0:
                break
            da = (f1 * j22 - f2 * j12) / det
            db = (j11 * f2 - j21 * f1) / det
            a_new, b_new = a - da, b - db
            if a_new <= 0 or b_new <= 0:
                a_new, b_new = max(a_new, a / 2), max(b_new, b / 2)
            done = abs(a_new - a) <= 1e-12 * a and abs(b_new - b) <= 1e-12 * b
            a, b = a_new, b_new
            if done:
                break
    log_b = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    ll = (a - 1) * n * g1 + (b - 1) * n * g2 - n * log_b
    return a, b, ll


def fit_from_stats(n: int, mean: float, var: float, lo: float, hi: float, sum_log_lo: float,
                   sum_log_hi: float, method: str = "mle") -> list[dict]:
    """All three fits from aggregated statistics: a list of parameter dicts."""
    fits = []
    if n <= 0:
        return fits
    sigma = math.sqrt(var) if var > 0 else 0.0
    if sigma > 0:
        ll = -0.5 * n * (math.log(2 * math.pi * var) + 1)
        fits.append(dict(family="normal", loc=mean, scale=sigma, shape_a=None, shape_b=None,
                         log_likelihood=ll, n=n))
    width = hi - lo
    if width > 0 and sigma > 0:
        g1 = sum_log_lo / n - math.log(width)
        g2 = sum_log_hi / n - math.log(width)
        beta = _fit_beta(n, (mean - lo) / width, var / (width * width), g1, g2, method)
        if beta:
            a, b, ll = beta
            fits.append(dict(family="beta", loc=lo, scale=width, shape_a=a, shape_b=b,
                             log_likelihood=ll - n * math.log(width), n=n))
        gamma = _fit_gamma(n, mean - lo, sum_log_lo / n, var, method)
        if gamma:
            a, theta, ll = gamma
            fits.append(dict(family="gamma", loc=lo, scale=theta, shape_a=a, shape_b=None,
                             log_likelihood=ll, n=n))
    return fits


def best_fit(fits: list[dict]) -> dict | None:
    best = None
    for f in sorted(fits, key=lambda f: FAMILIES.index(f["family"])):
        if best is None or f["log_likelihood"] > best["log_likelihood"]:
            best = f
    return best


def fit_quantile(fit: dict, p: float) -> float:
    if fit["family"] == "normal":
        return special.normal_quantile(p, fit["loc"], fit["scale"])
    if fit["family"] == "gamma":
        return fit["loc"] + special.gamma_quantile(p, fit["shape_a"], fit["scale"])
    return fit["loc"] + fit["scale"] * special.beta_quantile(p, fit["shape_a"], fit["shape_b"])


def _group_stats(df: DataFrame, value: Column, keys: Sequence[str], weight: str | None = None):
    times = F.col(quoted(weight)) if weight else F.lit(1)
    data, gkeys = with_group_keys(df.withColumn("_dx", finite_or_null(value)).withColumn("_w", times), keys)
    kc = [quoted(k) for k in gkeys]
    data = data.where("_dx IS NOT NULL")
    means = data.groupBy(*kc).agg(F.sum("_w").alias("_n"), F.expr("sum(_dx * _w) / sum(_w)").alias("_mean"),
                                  F.min("_dx").alias("_min"), F.max("_dx").alias("_max"))
    means = settled(means)
    pad = F.lit(PAD) * (F.col("_max") - F.col("_min"))
    scaled = join_on_keys(data, means, gkeys).withColumn("_lo", F.col("_min") - pad).withColumn("_hi", F.col("_max") + pad)
    log = lambda gap: F.sum(F.when(F.col("_hi") > F.col("_lo"), F.col("_w") * F.log(gap)))
    stats = scaled.groupBy(*kc, "_n", "_mean", "_lo", "_hi").agg(
        F.expr("sum(_w * pow(_dx - _mean, 2)) / _n").alias("_var"), log(F.col("_dx") - F.col("_lo")).alias("_sll"),
        log(F.col("_hi") - F.col("_dx")).alias("_slh")).collect()
    return data, gkeys, stats


def fit_distributions(df: DataFrame, value: str | Column, *, keys: Sequence[str] = (),
                      method: str = "mle") -> DataFrame:
    """Per group and family: ``family, loc, scale, shape_a, shape_b, log_likelihood, n``.

    The groups are model parameters (one per analysed column or category), so the
    statistics are collected, one row per group.
    """
    data, gkeys, stats = _group_stats(df, as_col(value), keys)
    rows = []
    for s in stats:
        g = tuple(s[k] for k in keys)
        for f in fit_from_stats(s["_n"], s["_mean"], s["_var"], s["_lo"], s["_hi"],
                                s["_sll"] or 0.0, s["_slh"] or 0.0, method):
            rows.append(g + tuple(f[c] for c in ("family", "loc", "scale", "shape_a", "shape_b",
                                                 "log_likelihood", "n")))
    key_schema = [f"{quoted(k)} {df.schema[k].dataType.simpleString()}" for k in keys]
    return df.sparkSession.createDataFrame(rows, ", ".join(key_schema + [FIT_SCHEMA]))


def select_distribution(df: DataFrame, value: str | Column, *, keys: Sequence[str] = (),
                        method: str = "mle", lower_p: float = LOWER_P,
                        upper_p: float = UPPER_P, weight: str | None = None) -> DataFrame:
    """Per group, the best family with its parameters and its ``lower_q`` and ``upper_q`` bounds."""
    data, gkeys, stats = _group_stats(df, as_col(value), keys, weight)
    rows = []
    for s in stats:
        g = tuple(s[k] for k in keys)
        fit = best_fit(fit_from_stats(s["_n"], s["_mean"], s["_var"], s["_lo"], s["_hi"],
                                      s["_sll"] or 0.0, s["_slh"] or 0.0, method))
        if fit is None:
            continue
        rows.append(g + tuple(fit[c] for c in ("family", "loc", "scale", "shape_a", "shape_b",
                                               "log_likelihood", "n"))
                    + (fit_quantile(fit, lower_p), fit_quantile(fit, upper_p)))
    key_schema = [f"{quoted(k)} {df.schema[k].dataType.simpleString()}" for k in keys]
    schema = ", ".join(key_schema + [FIT_SCHEMA, "lower_q double, upper_q double"])
    return df.sparkSession.createDataFrame(rows, schema)


def distribution_outliers(df: DataFrame, value: str | Column, *, keys: Sequence[str] = (),
                          method: str = "mle", weight: str | None = None) -> DataFrame:
    """Rows strictly outside the 1% and 99% quantiles of their group's best fit.

    Each row counts ``weight`` times where that column is named.
    """
    best = select_distribution(df, value, keys=keys, method=method, weight=weight)
    user_keys = list(keys)
    data, gkeys = with_group_keys(df.withColumn("_dx", finite_or_null(as_col(value))), user_keys)
    if not user_keys:
        best = best.withColumn(gkeys[0], F.lit(0))
    joined = join_on_keys(data, broadcast_if_small(best.select(*[quoted(k) for k in gkeys], "family",
                                                               "lower_q", "upper_q")), gkeys)
    out = joined.where((F.col("_dx") < F.col("lower_q")) | (F.col("_dx") > F.col("upper_q"))).drop("_dx")
    if not user_keys:
        out = out.drop(gkeys[0])
    return out


# Free location and scale

#: Distances of the support's ends from the extreme values, as powers of ten of the values' range.
_NEAREST, _FARTHEST = -9.0, 1.5
#: A family with fewer parameters is preferred if its mean log-density is at most this much lower.
_SIMPLER = 0.001
_FREE_FITS = ("col_name string, family string, params array<double>, low double, high double, mean_log_density double")


def _bounded_beta(mean: float, variance: float, log_u: float, log_v: float) -> tuple[float, float, float]:
    """Shapes of at least 1 and the mean log-density, for values scaled to 0..1."""
    def level(a: float, b: float) -> float:
        return (a - 1) * log_u + (b - 1) * log_v - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))

    fit = _fit_beta(1, mean, variance, log_u, log_v, "mle")
    if fit and fit[0] >= 1 and fit[1] >= 1:
        return fit[0], fit[1], level(fit[0], fit[1])
    # The likelihood has one top, so with a shape below 1 the best allowed one is at the edge.
    edge = [(1.0, max(1.0, -1 / log_v)), (max(1.0, -1 / log_u), 1.0)]
    return max(((a, b, level(a, b)) for a, b in edge), key=lambda found: found[2])


def fit_free(values: np.ndarray, counts: np.ndarray) -> dict | None:
    """The likeliest Gaussian, beta or gamma distribution of counted values, its support fitted too.

    Shapes are at least 1, which keeps the likelihood finite. For each distance of the support's
    ends from the extreme values, the best shapes follow from a few sums; distances are searched
    on ever finer grids. ``None`` with fewer than two distinct values.
    """
    share, least, most = counts / counts.sum(), values.min(), values.max()
    if least == most:
        return None
    mean = float(share @ values)
    variance, size = float(share @ (values - mean) ** 2), float(most - least)

    def gamma(near: float) -> tuple[float, dict]:
        loc = least - size * 10 ** near
        away, logs = mean - loc, float(share @ np.log(values - loc))
        shape = (_fit_gamma(1, away, logs, variance, "mle") or (1.0,))[0]
        shape = max(shape, 1.0)
        scale = away / shape
        level = (shape - 1) * logs - shape - math.lgamma(shape) - shape * math.log(scale)
        return level, {"family": "gamma", "loc": loc, "scale": scale, "shape_a": shape, "shape_b": None}

    def beta(near: float, far: float) -> tuple[float, dict]:
        loc, end = least - size * 10 ** near, most + size * 10 ** far
        width = end - loc
        a, b, level = _bounded_beta((mean - loc) / width, variance / width ** 2, float(share @ np.log((values - loc) / width)),
                                    float(share @ np.log((end - values) / width)))
        return level - math.log(width), {"family": "beta", "loc": loc, "scale": width, "shape_a": a, "shape_b": b}

    found = [(-0.5 * (math.log(2 * math.pi * variance) + 1),
              {"family": "normal", "loc": mean, "scale": math.sqrt(variance), "shape_a": None, "shape_b": None})]
    for family, ends in ((gamma, 1), (beta, 2)):
        step = 1.3
        grid = np.arange(_NEAREST, _FARTHEST + step, step)
        best = max(((*family(*at), at) for at in itertools.product(grid, repeat=ends)), key=lambda f: f[0])
        while step > 0.01:
            step /= 3
            around = itertools.product(*[[c + i * step for i in range(-3, 4) if c + i * step >= _NEAREST] for c in best[2]])
            best = max([best, *((*family(*at), at) for at in around)], key=lambda f: f[0])
        found.append(best[:2])
    most_likely = max(level for level, _ in found)
    level, fit = next(f for f in found if f[0] >= most_likely - _SIMPLER)
    return fit | {"mean_log_density": level}


def free_distribution_outliers(df: DataFrame, rid: str, columns: Sequence[str]) -> DataFrame:
    """Values outside the 1% and 99% quantiles of each column's best distribution, support fitted freely.

    Returns for each row and column with a finite value ``rid``, ``col_name``, ``value``,
    ``family``, ``params`` (shapes, then location and scale), ``low``, ``high`` and
    ``is_outlier``. Columns with one distinct value have no family and no outliers.

    Values are summed up in bins that are narrow near the mean and grow with the distance from
    it, so a column is fitted by one small task, however many rows it has.
    """
    long = long_values(df, columns, ids=[rid]).where(F.abs("x") < F.lit(math.inf))
    scales = settled(long.groupBy("col_name").agg(F.avg("x").alias("_m"), F.stddev_pop("x").alias("_s")))
    z = F.when(F.col("_s") > 0, (F.col("x") - F.col("_m")) / F.col("_s")).otherwise(0.0)
    place = F.round(F.asinh(z / 0.001) * 1000)
    bins = long.join(scales, "col_name").groupBy("col_name", place.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("x").alias("centre"), F.min("x").alias("least"), F.max("x").alias("most"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bin")
        centre = group["centre"].to_numpy(float)
        centre[0], centre[-1] = group["least"].min(), group["most"].max()
        found = fit_free(centre, group["n"].to_numpy(float))
        name = group["col_name"].iloc[0]
        if found is None:
            return pd.DataFrame([[name, None, None, None, None, None]], columns=["col_name", "family", "params", "low", "high", "mean_log_density"])
        params = [found[c] for c in ("shape_a", "shape_b", "loc", "scale") if found[c] is not None]
        return pd.DataFrame([[name, {"normal": "gaussian"}.get(found["family"], found["family"]), params, fit_quantile(found, LOWER_P),
                              fit_quantile(found, UPPER_P), found["mean_log_density"]]],
                            columns=["col_name", "family", "params", "low", "high", "mean_log_density"])

    # A stated number of partitions keeps adaptive execution from putting all fits into one task.
    fits = settled(bins.repartition(4 * len(columns), "col_name").groupBy("col_name").applyInPandas(fit, _FREE_FITS))
    outside = F.coalesce((F.col("x") < F.col("low")) | (F.col("x") > F.col("high")), F.lit(False))
    return long.join(fits, "col_name").select(rid, "col_name", F.col("x").alias("value"), "family", "params", "low", "high",
                                              outside.alias("is_outlier"))
