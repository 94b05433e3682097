"""The shared tally of all columns, against each detector on the rows themselves."""

import random

from pyspark.sql import functions as F

from tablescrub.operators import  fences, tallies

COLUMNS = ("even", "tail", "few", "same")


def _table(spark, seed=3, n=900):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        tail = 7.0 if rnd.random() < 0.33 else rnd.lognormvariate(0, 1.5)
        rows.append((i, rnd.gauss(5, 2), tail, float(rnd.choice([1, 1, 1, 2, 3, 50])), 4.0))
    rows += [(n, None, float("nan"), 2.0, 4.0), (n + 1, 500.0, -80.0, None, 4.0)]
    return spark.createDataFrame(rows, "rid long, even double, tail double, few double, same double")


def test_tallies_add_up_and_can_be_taken_away(spark):
    long = fences.long_values(_table(spark), COLUMNS, ids=["rid"])
    removed, left = long.where("rid % 7 = 0"), long.where("rid % 7 <> 0")
    whole = tallies.tally(long)
    rows = lambda t: sorted(map(str, t.select("col_name", "x", "n").collect()))
    assert rows(tallies.take_away(whole, tallies.tally(removed))) == rows(tallies.tally(left))
    assert rows(tallies.add(tallies.tally(removed), tallies.tally(left))) == rows(whole)
    assert whole.agg(F.sum("n")).first()[0] == long.count()
