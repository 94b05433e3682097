"""Fitted distributions and mixture distances, against numerical integration and plain algebra."""

import math

import numpy as np
import pytest

from tablescrub.operators import distributions


def _share_below(density, low, high, steps=200_000):
    """Integral of a density by the midpoint rule."""
    width = (high - low) / steps
    return float(sum(density(low + (np.arange(steps) + 0.5) * width)) * width)


@pytest.mark.parametrize("share", [0.01, 0.5, 0.99])
def test_quantiles_cut_off_their_share(share):
    normal = {"family": "normal", "loc": 3.0, "scale": 2.0}
    at = distributions.fit_quantile(normal, share)
    assert math.isclose(_share_below(lambda x: np.exp(-((x - 3) / 2) ** 2 / 2) / (2 * math.sqrt(2 * math.pi)), -30, at), share, rel_tol=1e-5)

    gamma = {"family": "gamma", "loc": 1.0, "scale": 2.0, "shape_a": 2.5}
    at = distributions.fit_quantile(gamma, share)
    assert math.isclose(_share_below(lambda x: x**1.5 * np.exp(-x / 2) / (math.gamma(2.5) * 2**2.5), 0, at - 1), share, rel_tol=1e-4)

    beta = {"family": "beta", "loc": -1.0, "scale": 4.0, "shape_a": 2.0, "shape_b": 3.0}
    at = distributions.fit_quantile(beta, share)
    assert math.isclose(_share_below(lambda x: 12 * x * (1 - x) ** 2, 0, (at + 1) / 4), share, rel_tol=1e-5)


@pytest.mark.parametrize("family", ["normal", "gamma", "beta"])
def test_the_family_that_made_the_values_wins(spark, family):
    rng = np.random.default_rng(3)
    values = {"normal": rng.normal(50, 5, 4000), "gamma": rng.gamma(1.5, 10, 4000), "beta": rng.beta(0.5, 0.5, 4000)}[family]
    rows = [("g", float(v)) for v in values] + [("g", None), ("g", math.nan), ("constant", 1.0), ("constant", 1.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    best = distributions.select_distribution(df, "x", keys=["k"]).collect()
    assert [(r.k, r.family, r.n) for r in best] == [("g", family, 4000)]
    outside = distributions.distribution_outliers(df, "x", keys=["k"]).collect()
    assert sorted(r.x for r in outside) == sorted(v for v in values if v < best[0].lower_q or v > best[0].upper_q)
    assert 0.005 < len(outside) / 4000 < 0.05


@pytest.mark.parametrize("family", ["gamma", "beta", "normal"])
def test_free_fit_recovers_shifted_distributions(family):
    rng = np.random.default_rng(3)
    x = {"gamma": 40 + rng.gamma(3, 2, 20_000), "beta": -5 + 20 * rng.beta(2, 4, 20_000), "normal": rng.normal(7, 2, 20_000)}[family]
    true = {"gamma": (40, 2.0), "beta": (-5, 20.0), "normal": (7, 2.0)}[family]
    fit = distributions.fit_free(x, np.ones(len(x)))
    tails = [distributions.fit_quantile(fit, p) for p in (0.01, 0.99)]
    assert np.allclose(tails, np.quantile(x, [0.01, 0.99]), atol=0.03 * (x.max() - x.min()))
    assert fit["family"] == family and abs(fit["loc"] - true[0]) < 0.3
    assert distributions.fit_free(np.array([3.0]), np.array([9.0])) is None


def test_free_outliers_of_each_column(spark):
    rng = np.random.default_rng(5)
    rows = [(i, float(v), 4.0) for i, v in enumerate(10 + rng.gamma(2, 1, 3000))] + [(9000, float("nan"), None), (9001, 90.0, 4.0)]
    got = distributions.free_distribution_outliers(spark.createDataFrame(rows, "rid long, a double, b double"), "rid", ["a", "b"]).collect()
    assert {r.family for r in got if r.col_name == "b"} == {None} and not any(r.is_outlier for r in got if r.col_name == "b")
    a = {r.rid: r for r in got if r.col_name == "a"}
    assert len(a) == 3001 and a[9001].is_outlier and len({tuple(r.params) for r in a.values()}) == 1
    assert all(r.is_outlier == (r.value < r.low or r.value > r.high) for r in a.values())
