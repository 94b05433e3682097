"""Cleaning: real and disguised missing values, numbers stored as text.

The whole cleaning of a table parses every number once into a stored table. What fails to
parse there tells which text columns are numeric; the rest is a filter. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.numeric import string_columns
from tablescrub.functions.text import (NULL_SENTINEL, nullify_disguised, parse_numeric_text,
                                        trim_spaces)
from tablescrub.operators.keys import quoted
from tablescrub.session import stored

# A text column becomes numeric when strictly less than this share of its values fail to parse.
PROMOTE_BELOW = 0.3
# The null policy keeps null as a category in columns with at most this many distinct values.
MAX_CATEGORIES = 5


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, in any (or the given) column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def drop_null_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any text column; nulls elsewhere are kept."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.dropna(how="any", subset=cols) if cols else df


def fill_null_strings(df: DataFrame, columns: Sequence[str] | None = None,
                      sentinel: str = NULL_SENTINEL) -> DataFrame:
    """Replace null text by a sentinel so that missing becomes its own category."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.fillna(sentinel, subset=cols) if cols else df


def cardinality_null_policy(df: DataFrame, columns: Sequence[str] | None = None, *,
                            max_categories: int = MAX_CATEGORIES,
                            sentinel: str = NULL_SENTINEL) -> DataFrame:
    """Keep null as a category in low-cardinality text columns, else drop its rows.

    Columns are taken in order and each is counted on the rows that survive the
    earlier ones, so every column costs one bounded aggregate: it only needs to
    know whether more than ``max_categories`` distinct values remain.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    out = df
    for c in cols:
        filled = F.coalesce(F.col(quoted(c)), F.lit(sentinel))
        out = out.withColumn(c, filled)
        n = out.select(quoted(c)).distinct().limit(max_categories + 1).count()
        if n > max_categories:
            out = out.where(F.col(quoted(c)) != F.lit(sentinel))
    return out


def nullify_disguised_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim text columns and turn disguised missing values into null."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: nullify_disguised(F.col(quoted(c))) for c in cols}) if cols else df


def drop_disguised_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim text, null out disguised missing values, then drop every row holding a null."""
    return drop_null_rows(nullify_disguised_columns(df, columns))


def numeric_text_profile(df: DataFrame, columns: Sequence[str] | None = None, *,
                         mode: str = "safe", threshold: float = PROMOTE_BELOW) -> DataFrame:
    """Per text column: ``col_name, n_values, n_failed, fail_share, promote``.

    All columns are profiled over all rows, in one aggregate.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "col_name string, n_values bigint, n_failed bigint, fail_share double, promote boolean")
    # Parsed in a projection, where common subexpressions of the parse are computed once.
    return _profile_of_parsed(df.select(*[parse_numeric_text(F.col(quoted(c)), mode).alias(f"_p{i}") for i, c in enumerate(cols)]),
                              cols, threshold)


def _profile_of_parsed(parsed: DataFrame, cols: Sequence[str], threshold: float) -> DataFrame:
    """The profile of ``cols``, whose parsed values are ``_p0, _p1, ..``, null where they failed."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(f"_p{i}").isNull()).alias(f"_f{i}") for i in range(len(cols))]
    row = parsed.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.lit(i).alias("_pos"), F.col(f"_f{i}").alias("n_failed"))
        for i, c in enumerate(cols)]))
    long = row.select(F.col("_n").alias("n_values"), cells.alias("_c")).select(
        "_c.col_name", "_c._pos", "n_values", "_c.n_failed")
    share = F.try_divide(F.col("n_failed").cast("double"), F.col("n_values").cast("double"))
    return long.orderBy("_pos").select(
        "col_name", F.col("n_values").cast("long").alias("n_values"),
        F.col("n_failed").cast("long").alias("n_failed"), share.alias("fail_share"),
        (share < F.lit(threshold)).alias("promote"))


def promoted_columns(profile: DataFrame) -> list[str]:
    """The column names a profile promotes (one row per column: a schema-sized collect)."""
    return [r["col_name"] for r in profile.collect() if r["promote"]]


def clean_table(df: DataFrame, *, numeric_text: Sequence[str] | None = None,
                mode: str = "safe", threshold: float = PROMOTE_BELOW,
                require_numeric: bool = False) -> DataFrame:
    """Clean a raw table: drop nulls, repair numbers stored as text, drop disguised nulls.

    Text columns (or only ``numeric_text``) that are mostly numeric on the rows
    without nulls become doubles; rows where such a column fails to parse are
    dropped, the other text is trimmed and rows with a disguised missing value are
    dropped. With ``require_numeric``, a listed column that is not mostly numeric is
    an error rather than left as text.
    """
    candidates = list(numeric_text) if numeric_text is not None else string_columns(df)
    if not candidates:
        return drop_null_rows(nullify_disguised_columns(df))
    # The text itself is only needed for columns that may stay text.
    texts = [c for c in df.columns if not (require_numeric and c in candidates)]
    numbers = {c: f"_p{i}" for i, c in enumerate(candidates)}
    parsed = stored(drop_null_rows(df).select(*map(quoted, texts), *[
        parse_numeric_text(F.col(quoted(c)), mode).alias(p) for c, p in numbers.items()]), "parsed")
    profile = _profile_of_parsed(parsed, candidates, threshold).collect()
    # A table without complete rows has no value that fails, so it stops nothing.
    promote = [r["col_name"] for r in profile if r["promote"] or (require_numeric and r["fail_share"] is None)]
    if require_numeric:
        missing = [c for c in candidates if c not in promote]
        if missing:
            raise ValueError(f"columns with {threshold:.0%} or more unparsable values: {missing}")
    other_text = [c for c in string_columns(df) if c not in promote]
    return drop_null_rows(parsed.select(*[
        F.col(numbers[c]).alias(c) if c in promote else nullify_disguised(F.col(quoted(c))).alias(c) if c in other_text else F.col(quoted(c))
        for c in df.columns]))


def trimmed_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: trim_spaces(F.col(quoted(c))) for c in cols}) if cols else df
