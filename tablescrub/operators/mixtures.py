"""Gaussian mixtures of single columns, all columns fitted at once.

Each column's z-scores are first summed up in bins that are narrow near the mean and grow
with the distance from it. A bin keeps its count, mean and variance. However many rows
there are, a column has at most some ten thousand bins, so its fit is one small task that
can afford many starts. The rows are then scored by Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.operators.fences import flag_outside, long_values
from tablescrub.session import checkpoint_root

COMPONENTS = 3
MIN_VARIANCE = 1e-6
SEEDED_STARTS = 20
#: All starts are improved by a few steps; the likeliest are then followed to the end.
_FIRST_STEPS, _FOLLOWED, _LAST_STEPS = 25, 4, 500
#: Bins are about ``sqrt(z**2 + _FINEST**2) / _BINS_PER_UNIT`` wide.
_FINEST, _BINS_PER_UNIT = 0.01, 2000

Mixture = tuple[np.ndarray, np.ndarray, np.ndarray]


def _of_clusters(share: np.ndarray, centre: np.ndarray, spread: np.ndarray, means: np.ndarray) -> Mixture:
    """Weights, means and variances of the clusters around ``means``."""
    nearest = np.abs(centre - means[:, None]).argmin(0)
    mass = np.bincount(nearest, share, len(means))
    known = np.maximum(mass, 1e-12)
    means = np.where(mass > 0, np.bincount(nearest, share * centre, len(means)) / known, means)
    variances = np.bincount(nearest, share * ((centre - means[nearest]) ** 2 + spread), len(means)) / known
    return np.maximum(mass, 1e-6) / np.maximum(mass, 1e-6).sum(), means, np.maximum(variances, MIN_VARIANCE)


def _starts(share: np.ndarray, centre: np.ndarray, spread: np.ndarray, k: int) -> Iterator[Mixture]:
    """Clusters around spread-out values, plain draws, and narrow peaks at the most frequent values."""
    for seed in range(SEEDED_STARTS):
        rng = np.random.default_rng(seed)
        if seed % 2:
            yield np.full(k, 1 / k), rng.choice(centre, k, p=share), np.ones(k)
            continue
        means = [rng.choice(centre, p=share)]
        while len(means) < k:
            far = share * np.min([(centre - m) ** 2 for m in means], axis=0)
            means.append(rng.choice(centre, p=far / far.sum() if far.sum() > 0 else share))
        yield _of_clusters(share, centre, spread, np.array(means))
    for peak in np.argsort(-share, kind="stable")[:k]:
        weights, means, variances = _of_clusters(share, centre, spread, np.append(np.quantile(centre, np.linspace(0.2, 0.8, k - 1)), centre[peak]))
        means[-1], variances[-1] = centre[peak], MIN_VARIANCE
        yield weights, means, variances


def _climb(share: np.ndarray, centre: np.ndarray, spread: np.ndarray, start: Mixture, steps: int) -> tuple[float, Mixture]:
    """Expectation maximisation from one start: the mean log-density reached, and the mixture."""
    (weights, means, variances), last = start, -math.inf
    for _ in range(steps):
        gaps = (centre - means[:, None]) ** 2 + spread
        parts = (np.log(np.maximum(weights, 1e-300)) - np.log(2 * np.pi * variances) / 2)[:, None] - gaps / (2 * variances[:, None])
        top = parts.max(0)
        total = top + np.log(np.exp(parts - top).sum(0))
        level = float(total @ share)
        if level - last < 1e-7:
            break
        last, best = level, (weights, means, variances)
        held = np.exp(parts - total) * share
        mass = held.sum(1)
        known = np.maximum(mass, 1e-300)
        means = np.where(mass > 1e-12, held @ centre / known, means)
        moments = (held * ((centre - means[:, None]) ** 2 + spread)).sum(1) / known
        weights, variances = mass / mass.sum(), np.maximum(moments, MIN_VARIANCE)
    return last, best


def fit_bins(count: np.ndarray, centre: np.ndarray, spread: np.ndarray, k: int = COMPONENTS) -> Mixture:
    """The likeliest mixture over all starts, for bins with a count, a mean and a variance."""
    share = count / count.sum()
    begun = sorted((_climb(share, centre, spread, start, _FIRST_STEPS) for start in _starts(share, centre, spread, k)),
                   key=lambda found: -found[0])
    return max((_climb(share, centre, spread, start, _LAST_STEPS) for _, start in begun[:_FOLLOWED]), key=lambda found: found[0])[1]


def univariate_mixtures(df: DataFrame, rid: str, columns: Sequence[str], k: int = COMPONENTS) -> DataFrame:
    """Fit ``k`` Gaussians to each column alone and flag values at an unusual distance.

    Returns, for each row and column with a finite value, ``rid``, ``col_name``, the column's
    ``weights``, ``means`` and ``variances`` in z-scores, the likeliest component ``c_no``,
    the ``distance`` to its mean in standard deviations, and ``is_outlier``: whether the
    adaptive fence of that component puts the distance outside. A constant column has
    z-scores of 0. Columns without values are absent.
    """
    checkpoint_root(df.sparkSession)
    long = long_values(df, columns, ids=[rid]).where(F.abs("x") < F.lit(math.inf))
    # These tables have one row per column.
    scales = long.groupBy("col_name").agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd")).checkpoint()
    z = F.when(F.col("sd") > 0, (F.col("x") - F.col("mean")) / F.col("sd")).otherwise(0.0)
    scaled = long.join(F.broadcast(scales), "col_name").select(rid, "col_name", z.alias("z"))
    place = F.round(F.asinh(F.col("z") / _FINEST) * _BINS_PER_UNIT)
    bins = scaled.groupBy("col_name", place.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("z").alias("centre"), F.var_pop("z").alias("spread"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bin")
        found = fit_bins(*[group[c].to_numpy(float) for c in ("n", "centre", "spread")], k)
        return pd.DataFrame([[group["col_name"].iloc[0], *[part.tolist() for part in found]]],
                            columns=["col_name", "weights", "means", "variances"])

    # A stated number of partitions keeps adaptive execution from putting all fits into one task.
    fits = bins.repartition(4 * len(columns), "col_name").groupBy("col_name").applyInPandas(
        fit, "col_name string, weights array<double>, means array<double>, variances array<double>").checkpoint()
    part = lambda name, i: F.get(F.col(name), F.lit(i))
    squares = [(F.col("z") - part("means", i)) ** 2 / part("variances", i) for i in range(k)]
    levels = [F.log(F.greatest(part("weights", i), F.lit(1e-300))) - F.log(part("variances", i)) / 2 - squares[i] / 2 for i in range(k)]
    likeliest = F.array_max(F.array(*[F.struct(level.alias("level"), F.lit(-i).alias("c"), F.sqrt(squares[i]).alias("distance"))
                                      for i, level in enumerate(levels)]))
    scored = (scaled.join(F.broadcast(fits), "col_name").withColumn("best", likeliest)
              .select(rid, "col_name", "weights", "means", "variances", (-F.col("best.c")).cast("int").alias("c_no"), "best.distance"))
    return flag_outside(scored, "distance", keys=["col_name", "c_no"])
