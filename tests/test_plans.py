"""Plans of jobs without grouping keys, and the quality of the k-means fit."""

import numpy as np
from pyspark.sql import functions as F

from tablescrub.operators import detectors, fences


def test_no_cartesian_product_beyond_the_broadcast_limit(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(2000).select(F.col("id").alias("rid"), (F.col("id") % 97).cast("double").alias("x"),
                                      (F.col("id") % 7).cast("string").alias("s"))
        for found in (fences.adaptive_fence(df, "x"), fences.fixed_fence(df, "x", 2.0),
                      detectors.histogram_outliers(df, "x"), detectors.length_outliers(df, "s"),
                      detectors.frequency_outliers(df, "s")):
            found.collect()
            assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _lloyd_cost(x, k, seed):
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(100):
        nearest = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([x[nearest == j].mean(0) if (nearest == j).any() else centres[j] for j in range(k)])
    return ((x[:, None] - centres) ** 2).sum(2).min(1).sum()
