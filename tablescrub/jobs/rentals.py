"""Jobs over comparable rental income records: cleaning, amount parsing, detectors, versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.text import parse_numeric_text
from tablescrub.operators import cleaning, detectors, fences, findings, profile, versions
from tablescrub.operators.rows import with_row_id
from tablescrub.plans import pipelines
from tablescrub.session import latest_output, new_output, state_folder, stored
from tablescrub.sources.tables import read_table
from tablescrub.sources.tsv import read_tsv, write_tsv

TABLE = "rental_comps"
IDS = ("comp_id", "published_at")
# Amount columns, published as formatted text.
AMOUNTS = ("total_units", "gross_sqft", "est_gross_income", "gross_income_per_sqft", "est_expense",
           "expense_per_sqft", "net_operating_income", "full_market_value", "market_value_per_sqft",
           "comp_gross_sqft")
# Columns that arrive as numbers.
PLAIN_NUMBERS = ("year_built", "report_year", "latitude", "longitude")
# Amounts that are judged together, as they grow with a building.
TOGETHER = ("gross_sqft", "est_gross_income", "est_expense", "full_market_value")
# Other text columns.
TEXT = ("bbl", "address", "neighborhood", "building_class")


def rental_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def clean_rentals(df: DataFrame) -> DataFrame:
    """The cleaning of a rental delivery: amounts to doubles, rows with missing values dropped.

    Raises when an amount column has 30% or more unparsable values among the rows without nulls.
    """
    return cleaning.clean_table(df, numeric_text=AMOUNTS, require_numeric=True)


def clean_rental_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed rental table and write it as a headed TSV; returns the written table.

    It takes the place of the table that the last run wrote.
    """
    cleaned = clean_rentals(rental_comps(spark, data_dir))
    write_tsv(cleaned, new_output(spark, "clean_rental_comps", data_dir))
    return read_tsv(spark, latest_output(spark, "clean_rental_comps", data_dir), schema=cleaned.schema)


def scrub_rental_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, remove univariate vote losers, refit, remove multivariate vote losers; write the result."""
    cleaned = with_row_id(clean_rentals(rental_comps(spark, data_dir)), "rid")
    out = new_output(spark, "scrub_rental_comps", data_dir)
    return pipelines.scrub_table(cleaned, "rid", [*AMOUNTS, *PLAIN_NUMBERS], TOGETHER, output=out).drop("rid")


def detect_text_columns_rental_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and frequency outliers of every text column of the cleaned rental table."""
    cleaned = clean_rentals(rental_comps(spark, data_dir))
    long = stored(profile.long_text(cleaned, TEXT, ids=IDS), "texts")
    length = detectors.length_outliers(long, "value", keys=["col_name"])
    freq = detectors.frequency_outliers(long, "value", keys=["col_name"])
    return length.select(*IDS, "col_name", F.lit("length").alias("method"),
                         F.col("length").cast("double").alias("score")).unionByName(
        freq.select(*IDS, "col_name", F.lit("frequency").alias("method"),
                    F.col("n_same").cast("double").alias("score")))


def market_value_psf_fence_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose market value per square foot is abnormal within their neighborhood."""
    df = (rental_comps(spark, data_dir)
          .select(*IDS, "neighborhood",
                  parse_numeric_text(F.col("market_value_per_sqft")).alias("market_value_per_sqft"))
          .where(F.col("market_value_per_sqft").isNotNull()))
    return fences.adaptive_fence(df, "market_value_per_sqft", keys=["neighborhood"]).select(
        *IDS, "neighborhood", "market_value_per_sqft", "t")


def fixed_fence_comp_gross_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose comparable gross square footage lies beyond a fixed 2 IQR fence."""
    df = (rental_comps(spark, data_dir)
          .select(*IDS, parse_numeric_text(F.col("comp_gross_sqft")).alias("comp_gross_sqft")))
    return fences.fixed_fence(df, "comp_gross_sqft", 2.0).select(*IDS, "comp_gross_sqft")


def frequency_outliers_building_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose building class is unusually rare, weighted by rows."""
    df = rental_comps(spark, data_dir).select("comp_id", "building_class")
    return detectors.frequency_outliers(df, "building_class").select("comp_id", "building_class", "n_same")


def histogram_outliers_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose full market value falls in an unusually sparse bin of 50."""
    df = (rental_comps(spark, data_dir)
          .select(*IDS, parse_numeric_text(F.col("full_market_value")).alias("full_market_value"))
          .where(F.col("full_market_value").isNotNull()))
    return detectors.histogram_outliers(df, "full_market_value").select(*IDS, "full_market_value", "bin")


def value_counts_building_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per building class as published, null included."""
    return profile.value_counts(rental_comps(spark, data_dir), "building_class")


def numeric_text_profile_rental_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column, the share of values that fail to parse as numbers and the verdict."""
    df = cleaning.drop_null_rows(rental_comps(spark, data_dir))
    return cleaning.numeric_text_profile(df, TEXT + AMOUNTS)


def parse_numeric_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct amount text with its value under the strip rule and the safe rule."""
    texts = (profile.long_text(rental_comps(spark, data_dir), AMOUNTS)
             .where(F.col("value").isNotNull()).select(F.col("value").alias("raw_text")).distinct())
    return texts.select("raw_text", parse_numeric_text(F.col("raw_text"), "strip").alias("value_strip"),
                        parse_numeric_text(F.col("raw_text"), "safe").alias("value_safe"))


def merge_rental_comp_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into a current table holding the latest version of each record."""
    table = versions.VersionedTable(spark, f"{state_folder(spark, 'rental_current', data_dir)}/current",
                                    ["comp_id"], "published_at")
    return table.merge(rental_comps(spark, data_dir))


def detect_rental_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    """String and numeric detectors, the vote and multivariate k-means on the cleaned table.

    Rows repeat, so each cleaned row gets a generated ``rid``, materialised once.
    """
    cleaned = with_row_id(clean_rentals(rental_comps(spark, data_dir)), "rid")
    found = pipelines.detect_table(cleaned, "rid", numeric=[*AMOUNTS, *PLAIN_NUMBERS], text=TEXT)
    ids = cleaned.select("rid", *IDS)
    return found.join(ids, "rid").select("rid", *IDS, "col_name", "method", "score")


def detect_numeric_columns_rental_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the adaptive fence or in sparse histogram bins, in every numeric column.

    Cleaned rows that repeat are each reported.
    """
    cleaned = stored(clean_rentals(rental_comps(spark, data_dir)), "cleaned")
    long = fences.long_values(cleaned, [*AMOUNTS, *PLAIN_NUMBERS], ids=IDS)
    fence = fences.adaptive_fence(long, "x", keys=["col_name"])
    sparse = detectors.histogram_outliers(long, "x", keys=["col_name"])
    return findings.union_findings(*[
        found.select(*IDS, "col_name", F.lit(method).alias("method"), F.col(score).cast("double").alias("score"))
        for found, method, score in ((fence, "iqr", "x"), (sparse, "histogram", "bin"))])


VALUE_COUNTS_BUILDING_CLASS_SQL = """
SELECT building_class, count(*) AS n_rows FROM rental_comps GROUP BY building_class
"""

FREQUENCY_OUTLIERS_BUILDING_CLASS_SQL = """
WITH v AS (SELECT comp_id, building_class, CAST(count(*) OVER (PARTITION BY building_class) AS DOUBLE) AS x
           FROM rental_comps WHERE building_class IS NOT NULL),
q AS (SELECT quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3, count(*) AS n FROM v),
m(t) AS (SELECT 1.5 + 0.5 * i FROM range(18) r(i)),
c AS (SELECT m.t, count(*) FILTER (WHERE v.x < q.q1 - m.t * (q.q3 - q.q1)) AS k, any_value(q.n) AS n
      FROM m, v, q GROUP BY m.t),
pick AS (SELECT coalesce(min(t) FILTER (WHERE k * 50 <= n), 10.0) AS t FROM c)
SELECT v.comp_id, v.building_class, CAST(v.x AS BIGINT) AS n_same
FROM v, q, pick WHERE v.x < q.q1 - pick.t * (q.q3 - q.q1)
"""

MERGE_RENTAL_COMP_VERSIONS_SQL = """
SELECT DISTINCT * FROM rental_comps
QUALIFY published_at = max(published_at) OVER (PARTITION BY comp_id)
"""
