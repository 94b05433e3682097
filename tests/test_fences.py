import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescrub.operators import detectors, fences
from tablescrub.operators.quantiles import approx_quantiles, exact_quantiles

# Fence cases: values, expected quartiles, multiplier and flagged values.
CASES = {
    "spike": (list(range(1, 100)) + [1000], (25, 75), 1.5, [1000]),
    "on_fence": (list(range(1, 100)) + [150], (25, 75), 1.5, []),
    "widens": (list(range(1, 96)) + [160, 175, 190, 500, 1000], (25, 75), 2.5, [500, 1000]),
    "never": (list(range(1, 8)) + [1000], (2, 6), 10.0, [1000]),
    "zero_iqr": ([5] * 9 + [6], (5, 5), 10.0, [6]),
}


def _frame(spark, values, group=None):
    rows = [(i, float(v), group) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "rid bigint, x double, g string")


@pytest.mark.parametrize("case", sorted(CASES))
def test_adaptive_fence_cases(spark, case):
    values, (q1, q3), t, flagged = CASES[case]
    df = _frame(spark, values)
    table = fences.fence_table(df.select("x"), "x").first()
    assert (table["q1"], table["q3"]) == (q1, q3)
    out = fences.adaptive_fence(df, "x").collect()
    assert sorted(r["x"] for r in out) == flagged
    if flagged:
        assert {r["t"] for r in out} == {t}


def test_grouped_fence_stacks_cases(spark):
    df = None
    for name, (values, _, _, _) in CASES.items():
        part = _frame(spark, values, name)
        df = part if df is None else df.unionByName(part)
    df = df.unionByName(spark.createDataFrame([(999, None, None)], "rid bigint, x double, g string"))
    out = fences.adaptive_fence(df, "x", keys=["g"]).collect()
    got = {}
    for r in out:
        got.setdefault(r["g"], []).append(r["x"])
    expected = {k: v[3] for k, v in CASES.items() if v[3]}
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_lengths_use_the_same_fence(spark):
    values, _, _, flagged = CASES["spike"]
    df = spark.createDataFrame([(i, "a" * v) for i, v in enumerate(values)], "rid bigint, s string")
    out = detectors.length_outliers(df, "s").collect()
    assert sorted(r["length"] for r in out) == flagged


def test_nan_and_null_count_in_n_only(spark):
    values = list(range(1, 100)) + [1000]
    rows = [(i, float(v)) for i, v in enumerate(values)] + [(500, float("nan")), (501, None)]
    df = spark.createDataFrame(rows, "rid bigint, x double")
    t = fences.fence_table(df.select("x"), "x").first()
    assert t["n_rows"] == 102 and t["n_values"] == 100


def test_side_must_be_known(spark):
    with pytest.raises(ValueError):
        fences.adaptive_fence(_frame(spark, [1, 2, 3]), "x", side="right")


def _rank_value(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(p * len(s))) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in range(4):
        n = rnd.randint(1, 3000)
        hot = rnd.random() * 10
        for i in range(n):
            # one value holds about a third of every group, the rest spreads over a wide range
            v = hot if rnd.random() < 0.33 else rnd.lognormvariate(0, 3)
            rows.append((f"g{g}", v))
    rows.append(("g0", None))
    df = spark.createDataFrame(rows, "g string, x double")
    probs = (0.25, 0.5, 0.75)
    got = {r["g"]: r for r in exact_quantiles(df, "x", ["g"], probs).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == _rank_value(vals, p), (g, p)
        assert got[g]["n_values"] == len(vals)


def test_quantiles_of_all_sizes_of_doubles(spark):
    """Neighbouring, tiny, huge, negative and infinite doubles, each standing for several values."""
    rnd = random.Random(4)
    doubles = [0.0, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308, math.inf, 1.0, 2.0, 8.0, 0.1, 1e15]
    doubles += [math.nextafter(d, way) for d in doubles for way in (-math.inf, math.inf)]
    rows = [(s * d, rnd.randint(1, 5)) for d in doubles for s in (-1, 1)] + [(math.nan, 1), (None, 1)]
    probs = [i / 60 for i in range(61)]
    got = exact_quantiles(spark.createDataFrame(rows, "x double, n long"), "x", [], probs, weight="n").first()
    values = [d for d, n in rows if d is not None and not math.isnan(d) for _ in range(n)]
    assert got["n_values"] == len(values)
    assert [got[f"q{i}"] for i in range(61)] == [_rank_value(values, p) for p in probs]


def test_approx_quantiles_within_rank_error(spark):
    rnd = np.random.default_rng(5)
    vals = rnd.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    q = approx_quantiles(df, "x", [], (0.25, 0.75), accuracy=20).first()
    s = np.sort(vals)
    for i, p in enumerate((0.25, 0.75)):
        rank = np.searchsorted(s, q[f"q{i}"]) + 1
        assert abs(rank - math.ceil(p * len(s))) <= 0.05 * len(s)


def test_iqr_flags_and_fixed_fence(spark):
    # Quartiles 30 and 34: 60 lies beyond both fences.
    df = spark.createDataFrame([(1, 33), (2, 30), (3, 60), (4, 31), (5, 34)], "rid bigint, height bigint")
    flags = {r["rid"]: r["height_o"] for r in fences.iqr_flags(df, ["height"], ids=["rid"]).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: False, 5: False}
    assert [r["rid"] for r in fences.fixed_fence(df, "height", 2.0).collect()] == [3]
    assert fences.adaptive_fence(df, "height").count() == 0


def test_quantiles_compute_the_order_of_a_value_once(spark):
    """Spark must not copy that long expression into filters below the join with the ranks."""
    values = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "g string, x double")
    plan = exact_quantiles(values, "x", ["g"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LOG2") == 1
