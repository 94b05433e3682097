"""Jobs over building permit filings: missing values, category profiles, text detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.text import code_point_length, parse_numeric_text
from tablescrub.operators import cleaning, detectors, fences, profile
from tablescrub.plans import pipelines
from tablescrub.sources.tables import read_table

TABLE = "permit_filings"
KEY = "filing_id"
# Text columns of a filing, in schema order.
TEXT_COLUMNS = ("bbl", "job_type", "work_type", "filing_status", "borough", "initial_cost",
                "total_fee", "proposed_stories", "owner_business", "description")
# Columns holding a small set of codes.
CATEGORICAL = ("job_type", "work_type", "filing_status", "borough")


def permit_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def drop_disguised_missing_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings with text trimmed and no real or disguised missing value in any column."""
    return cleaning.drop_disguised_missing(permit_filings(spark, data_dir), TEXT_COLUMNS)


def cardinality_null_policy_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null kept as a category in low-cardinality text columns; rows dropped in the others."""
    return cleaning.cardinality_null_policy(permit_filings(spark, data_dir), TEXT_COLUMNS)


def distinct_counts_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each text column, null counting as one."""
    return profile.distinct_counts(permit_filings(spark, data_dir), TEXT_COLUMNS)


def distinct_values_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of the categorical columns with their row counts."""
    return profile.distinct_values(permit_filings(spark, data_dir), CATEGORICAL)


def disguised_null_profile_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real nulls, disguised missing values and clean distinct values per text column."""
    return profile.disguised_null_profile(permit_filings(spark, data_dir), TEXT_COLUMNS)


def length_outliers_permit_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings whose description is unusually short or long."""
    df = permit_filings(spark, data_dir).select(KEY, "description")
    out = detectors.length_outliers(df, "description", length_col="desc_length")
    return out.select(KEY, "description", F.col("desc_length").cast("int"))


def permit_cost_fence_by_job_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings whose parsed initial cost is abnormal for their job type."""
    df = (permit_filings(spark, data_dir)
          .select(KEY, "job_type", parse_numeric_text(F.col("initial_cost")).alias("initial_cost")))
    return fences.adaptive_fence(df, "initial_cost", keys=["job_type"]).select(
        KEY, "job_type", "initial_cost", "t")


def grouped_fence_initial_cost_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings whose parsed initial cost is abnormal for their borough as stored, null included."""
    df = (permit_filings(spark, data_dir)
          .select(KEY, "borough", parse_numeric_text(F.col("initial_cost")).alias("initial_cost")))
    return fences.adaptive_fence(df, "initial_cost", keys=["borough"]).select(
        KEY, "borough", "initial_cost", "t")


def string_findings_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually long, short or rare values in every text column, as findings."""
    df = permit_filings(spark, data_dir)
    return pipelines.string_findings(df, KEY, TEXT_COLUMNS)


DROP_DISGUISED_MISSING_PERMITS_SQL = """
WITH t AS (SELECT filing_id,
  trim(bbl, ' ') AS bbl, trim(job_type, ' ') AS job_type, trim(work_type, ' ') AS work_type,
  trim(filing_status, ' ') AS filing_status, trim(borough, ' ') AS borough,
  trim(initial_cost, ' ') AS initial_cost, trim(total_fee, ' ') AS total_fee,
  trim(proposed_stories, ' ') AS proposed_stories, existing_units,
  trim(owner_business, ' ') AS owner_business, trim(description, ' ') AS description, filed_at
  FROM permit_filings)
SELECT * FROM t WHERE
  filing_id IS NOT NULL AND existing_units IS NOT NULL AND filed_at IS NOT NULL
  AND lower(bbl) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
  AND lower(job_type) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
  AND lower(work_type) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
  AND lower(filing_status) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
  AND lower(borough) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
  AND lower(initial_cost) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
  AND lower(total_fee) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
  AND lower(proposed_stories) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
  AND lower(owner_business) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
  AND lower(description) NOT IN ('', 'nan', 'n/a', 'none', 'n\\a')
"""

DISTINCT_VALUES_PERMITS_SQL = """
WITH v AS (
  SELECT 'job_type' AS col_name, job_type AS value FROM permit_filings UNION ALL
  SELECT 'work_type', work_type FROM permit_filings UNION ALL
  SELECT 'filing_status', filing_status FROM permit_filings UNION ALL
  SELECT 'borough', borough FROM permit_filings),
c AS (SELECT col_name, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT col_name, value, n_rows,
       CAST(row_number() OVER (PARTITION BY col_name ORDER BY value COLLATE "C") AS INTEGER) AS ordinal
FROM c
"""

LENGTH_OUTLIERS_PERMIT_DESCRIPTION_SQL = """
WITH v AS (SELECT filing_id, description, CAST(length(description) AS DOUBLE) AS x FROM permit_filings),
q AS (SELECT quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3, count(*) AS n FROM v),
m(t) AS (SELECT 1.5 + 0.5 * i FROM range(18) r(i)),
c AS (SELECT m.t, count(*) FILTER (WHERE v.x < q.q1 - m.t * (q.q3 - q.q1)
                                   OR v.x > q.q3 + m.t * (q.q3 - q.q1)) AS k, any_value(q.n) AS n
      FROM m, v, q GROUP BY m.t),
pick AS (SELECT coalesce(min(t) FILTER (WHERE k * 50 <= n), 10.0) AS t FROM c)
SELECT v.filing_id, v.description, CAST(v.x AS INTEGER) AS desc_length
FROM v, q, pick
WHERE v.x < q.q1 - pick.t * (q.q3 - q.q1) OR v.x > q.q3 + pick.t * (q.q3 - q.q1)
"""
