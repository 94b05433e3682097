"""Mixtures of single columns, against plain fits on every value."""

import math

import numpy as np
from pyspark.sql import functions as F

from tablescrub.operators.mixtures import univariate_mixtures


def _mean_log_density(z, weights, means, variances):
    with np.errstate(divide="ignore"):
        parts = np.log(weights) - np.log(2 * np.pi * variances) / 2 - (z[:, None] - means) ** 2 / (2 * variances)
    top = parts.max(1)
    return float((top + np.log(np.exp(parts - top[:, None]).sum(1))).mean()), parts


def _plain_fit(z, seed):
    """Expectation maximisation on all values from three random ones."""
    weights, means, variances = np.full(3, 1 / 3), np.random.default_rng(seed).choice(z, 3), np.ones(3)
    for _ in range(200):
        _, parts = _mean_log_density(z, weights, means, variances)
        held = np.exp(parts - parts.max(1, keepdims=True))
        held /= held.sum(1, keepdims=True)
        mass = held.sum(0) + 1e-12
        means = held.T @ z / mass
        variances = np.maximum((held * (z[:, None] - means) ** 2).sum(0) / mass, 1e-6)
        weights = mass / mass.sum()
    return _mean_log_density(z, weights, means, variances)[0]


def test_fit_is_as_likely_as_ten_plain_fits(spark, data_root):
    columns = ["floor_area", "site_eui", "energy_star_score"]
    table = spark.read.parquet(f"{data_root}/sf0.01/energy_reports.parquet").select("report_id", *columns)
    got = univariate_mixtures(table, "report_id", columns).toPandas()
    for name in columns:
        values = table.select(F.col(name).cast("double").alias("x")).toPandas().x.to_numpy()
        values = values[np.isfinite(values)]
        rows = got[got.col_name == name]
        assert len(rows) == len(values)
        z = (values - values.mean()) / values.std(ddof=1)
        fit = [np.array(rows[c].iloc[0]) for c in ("weights", "means", "variances")]
        assert math.isclose(fit[0].sum(), 1) and (fit[2] >= 1e-6).all()
        level, parts = _mean_log_density(z, *fit)
        assert level >= max(_plain_fit(z, seed) for seed in range(10)) - 0.02
        best = parts.argmax(1)
        distances = np.abs(z - fit[1][best]) / np.sqrt(fit[2][best])
        assert np.allclose(np.sort(distances), np.sort(rows.distance), atol=1e-6)
        assert (np.bincount(best, minlength=3) == np.bincount(rows.c_no, minlength=3)).all()


def test_constant_missing_and_far_values(spark):
    rows = [(i, 5.0, None, float(i % 10)) for i in range(200)] + [(200, 5.0, None, 1e6), (201, math.inf, None, math.nan)]
    df = spark.createDataFrame(rows, "id long, same double, none double, x double")
    got = univariate_mixtures(df, "id", ["same", "none", "x"]).toPandas()
    assert got.groupby("col_name").size().to_dict() == {"same": 201, "x": 201}
    same = got[got.col_name == "same"]
    assert not same.is_outlier.any() and (same.distance < 1e-9).all()
    # The far value is a component of its own, so it lies at its centre.
    far = got[(got.col_name == "x") & (got.id == 200)].iloc[0]
    assert (got[got.col_name == "x"].c_no == far.c_no).sum() == 1 and far.distance < 1e-3
