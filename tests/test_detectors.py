from pyspark.sql import functions as F

from tablescrub.operators import detectors


def test_frequency_single_rare_value(spark):
    vals = ["a"] * 33 + ["b"] * 33 + ["c"] * 33 + ["z"]
    df = spark.createDataFrame(list(enumerate(vals)), "rid bigint, v string")
    out = detectors.frequency_outliers(df, "v").collect()
    assert [r["v"] for r in out] == ["z"] and out[0]["t"] == 1.5


def test_frequency_is_weighted_by_rows(spark):
    vals = ["a"] * 96 + ["w", "x", "y", "z"] + [None] * 3
    df = spark.createDataFrame(list(enumerate(vals)), "rid bigint, v string")
    out = detectors.frequency_outliers(df, "v").collect()
    assert sorted(r["v"] for r in out) == ["w", "x", "y", "z"] and {r["t"] for r in out} == {10.0}


def test_histogram_sparse_bin(spark):
    vals = [float(v) for v in range(10) for _ in range(10)] + [50.0]
    df = spark.createDataFrame(list(enumerate(vals)), "rid bigint, x double")
    out = detectors.histogram_outliers(df, "x").collect()
    assert [(r["x"], r["bin"]) for r in out] == [(50.0, 49)]


def test_bins_edges_and_constant(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 10.0), (2, 5.0), (3, None), (4, float("nan"))], "rid bigint, x double")
    bins = {r["rid"]: r["bin"] for r in detectors.equal_width_bins(df, "x").collect()}
    assert bins == {0: 0, 1: 49, 2: 25, 3: None, 4: None}
    const = spark.createDataFrame([(0, 3.0), (1, 3.0)], "rid bigint, x double")
    assert {r["bin"] for r in detectors.equal_width_bins(const, "x").collect()} == {0}
    assert detectors.histogram_outliers(const, "x").count() == 0


def test_attach_frequency_drops_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "A ")], "rid bigint, v string")
    got = {r["rid"]: r["n_same"] for r in detectors.attach_frequency(df, "v").collect()}
    assert got == {1: 2, 2: 2, 4: 1}


def test_rows_are_joined_to_rare_values_only(spark):
    df = spark.createDataFrame([("a", "b")[i % 50 == 0] for i in range(200)], "string").toDF("v")
    rare = detectors.frequency_outliers(df, "v")
    assert {(r["v"], r["n_same"]) for r in rare.collect()} == {("b", 4)} and rare.count() == 4
    assert rare._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
