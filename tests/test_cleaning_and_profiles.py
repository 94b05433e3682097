"""Null policies, cleaning rules and column profiles, on rows worked out by hand."""

import pytest

from tablescrub.operators import cleaning, profile
from tablescrub.operators.rows import with_row_id


def test_null_is_a_category_only_where_there_are_few(spark):
    rows = [("a", str(i)) for i in range(7)] + [(None, "8"), ("b", None), (None, None)]
    got = cleaning.cardinality_null_policy(spark.createDataFrame(rows, "few string, many string"), sentinel="none given").collect()
    # Rows without "many" go, as it has more than five values; null in "few" becomes a category.
    assert sorted(map(tuple, got)) == sorted([("a", str(i)) for i in range(7)] + [("none given", "8")])


def test_null_policy_counts_a_column_on_the_rows_that_are_left(spark):
    # Without the rows that the first column loses, the second has five values and keeps its null.
    rows = [(str(i), str(i % 4)) for i in range(8)] + [(None, "x"), (None, "y"), ("8", None)]
    got = cleaning.cardinality_null_policy(spark.createDataFrame(rows, "a string, b string"), sentinel="-").collect()
    assert len(got) == 9 and ("8", "-") in map(tuple, got)


def test_clean_table_parses_amounts_and_drops_missing(spark):
    rows = [(1, "$1,200", " ann "), (2, "7", "N/A"), (3, None, "bob"), (4, "(5)", "cy"), (5, "12", "dee"), (6, "x", "eve")]
    df = spark.createDataFrame(rows, "id long, amount string, name string")
    got = cleaning.clean_table(df, numeric_text=["amount"], require_numeric=True).collect()
    assert sorted((r.id, r.amount, r.name) for r in got) == [(1, 1200.0, "ann"), (4, 5.0, "cy"), (5, 12.0, "dee")]
    with pytest.raises(ValueError):
        cleaning.clean_table(df.where("id >= 5"), numeric_text=["amount"], require_numeric=True).collect()


def test_profiles(spark):
    rows = [("a", 1.0), ("a", float("nan")), (" None ", None), (None, -2.0), ("é", 5.0), ("Z", 5.0), (" a", 5.0)]
    df = spark.createDataFrame(rows, "s string, x double")
    assert [tuple(r) for r in profile.numeric_range(df, ["x"]).collect()] == [("x", 7, 5, -2.0, 5.0)]
    assert [tuple(r) for r in profile.distinct_counts(df, ["s"]).collect()] == [("s", 6)]
    values = sorted((r.ordinal, r.value, r.n_rows) for r in profile.distinct_values(df, ["s"]).collect())
    assert values == [(1, " None ", 1), (2, " a", 1), (3, "Z", 1), (4, "a", 2), (5, "é", 1)]
    # Rows, nulls, disguised nulls, and distinct values once trimmed.
    assert [tuple(r) for r in profile.disguised_null_profile(df, ["s"]).collect()] == [("s", 7, 1, 1, 3)]
    assert [tuple(r) for r in profile.approx_distinct_counts(df, ["s"]).collect()] == [("s", 5)]
    assert {(r.s, r.n_rows) for r in profile.value_counts(df, "s").collect()} == {("a", 2), (" None ", 1), (None, 1), ("é", 1), ("Z", 1), (" a", 1)}


def test_numbers_are_parsed_once(spark):
    df = spark.createDataFrame([(1, "$1,200", "ann"), (2, "(7)", "bob")], "id long, amount string, name string")
    cleaned = cleaning.clean_table(df, numeric_text=["amount"])
    assert sorted(map(tuple, cleaned.collect())) == [(1, 1200.0, "ann"), (2, 7.0, "bob")]
    # Whoever reads the cleaned rows finds numbers there, and no text to parse.
    assert "RLIKE" not in cleaned._jdf.queryExecution().toString()


def test_numbered_rows_are_read_by_column(spark):
    numbered = with_row_id(spark.createDataFrame([("a", 1.0), ("a", 1.0)], "s string, x double"))
    assert len({r.rid for r in numbered.collect()}) == 2
    assert "ReadSchema: struct<rid:bigint>" in numbered.select("rid")._jdf.queryExecution().toString()
