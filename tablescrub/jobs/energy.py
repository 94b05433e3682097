"""Jobs over the annual building energy and water reports.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.numeric import nan_to_null
from tablescrub.operators import cleaning, detectors, fences, findings, profile
from tablescrub.operators.keys import broadcast_if_small, join_on_keys, quoted
from tablescrub.sources.tables import read_table

TABLE = "energy_reports"
KEY = "report_id"
# The numeric measures analysed by the outlier detectors.
MEASURES = ("floor_area", "site_eui", "source_eui", "ghg_tonnes", "water_kgal", "energy_star_score")
# The measures profiled for their range, the reporting year included.
RANGE_COLUMNS = ("reporting_year",) + MEASURES


def energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def adaptive_fence_site_eui(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with abnormal site energy intensity under the adaptive fence."""
    df = energy_reports(spark, data_dir).select(KEY, "site_eui")
    return fences.adaptive_fence(df, "site_eui").select(KEY, "site_eui", "t")


def approx_adaptive_fence_floor_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with abnormal floor area, the fence's quartiles taken from a one-pass sketch."""
    df = energy_reports(spark, data_dir).select(KEY, "floor_area")
    return fences.adaptive_fence(df, "floor_area", exact=False, accuracy=1000).select(
        KEY, "floor_area", "t")


def grouped_fence_site_eui_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal site energy intensity within each property type, one fence per type."""
    df = energy_reports(spark, data_dir).select(KEY, "property_type", "site_eui")
    return fences.adaptive_fence(df, "site_eui", keys=["property_type"]).select(
        KEY, "property_type", "site_eui", "t")


def flag_new_year_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's reports outside fences learned from earlier years of their property type.

    Later years never change what was flagged before.
    """
    values = fences.long_values(energy_reports(spark, data_dir), MEASURES, ids=[KEY, "reporting_year", "property_type"])
    years = broadcast_if_small(values.select("property_type", F.col("reporting_year").alias("year")).distinct())
    earlier = join_on_keys(values, years, ["property_type"]).where("reporting_year < year")
    groups = ["year", "property_type", "col_name"]
    learned = fences.fence_table(earlier.select(*groups, "x"), "x", groups)
    spread = F.col("t") * (F.col("q3") - F.col("q1"))
    fence = learned.select(*groups, (F.col("q1") - spread).alias("lower_fence"), (F.col("q3") + spread).alias("upper_fence"))
    judged = join_on_keys(values.withColumn("year", F.col("reporting_year")), broadcast_if_small(fence), groups)
    return judged.where("x < lower_fence OR x > upper_fence").select(
        KEY, "reporting_year", "property_type", "col_name", F.col("x").alias("value"), "lower_fence", "upper_fence")


def attach_flags_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full report rows whose site energy intensity the adaptive fence flags, with ``t``."""
    df = energy_reports(spark, data_dir)
    return fences.adaptive_fence(df, "site_eui").select(*df.columns, "t")


def _measure_fences(df: DataFrame) -> DataFrame:
    """Adaptive-fence outliers of every measure, unpivoted: ``report_id, col_name, x, t``."""
    long = fences.long_values(df, MEASURES, ids=[KEY])
    return fences.adaptive_fence(long, "x", keys=["col_name"])


def _measure_histograms(df: DataFrame) -> DataFrame:
    """Sparse-bin outliers of every measure, unpivoted: ``report_id, col_name, bin``."""
    long = fences.long_values(df, MEASURES, ids=[KEY])
    return detectors.histogram_outliers(long, "x", keys=["col_name"])


def remove_fence_outliers_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports flagged by the adaptive fence in no measure, unchanged."""
    df = energy_reports(spark, data_dir)
    return findings.remove_outliers(df, _measure_fences(df), KEY, KEY)


def union_findings_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of the exact detectors (fence on the value, sparse histogram bins) for all measures."""
    df = energy_reports(spark, data_dir)
    return findings.union_findings(
        findings.as_long_findings(_measure_fences(df), KEY, "iqr", "x"),
        findings.as_long_findings(_measure_histograms(df), KEY, "histogram", "bin"))


def outlier_summary_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged per measure and exact detector, and their share of all rows."""
    df = energy_reports(spark, data_dir)
    found = union_findings_energy_reports(spark, data_dir)
    return findings.outlier_summary(found, df.count(), MEASURES, ("iqr", "histogram"))


def iqr_flags_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with a flag per measure: outside the 1.5 IQR fences of its column."""
    return fences.iqr_flags(energy_reports(spark, data_dir), MEASURES, 1.5, ids=[KEY])


def quartile_fences_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 1.5 IQR fences of every measure."""
    return fences.quartile_fences(energy_reports(spark, data_dir), MEASURES, 1.5)


def approx_quartile_fences_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (well inside a 5% rank error) and 1.5 IQR fences per measure."""
    return fences.quartile_fences(energy_reports(spark, data_dir), MEASURES, 1.5,
                                  exact=False, accuracy=1000)


def numeric_range_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, values present, minimum and maximum of each numeric column."""
    return profile.numeric_range(energy_reports(spark, data_dir), RANGE_COLUMNS)


def drop_null_rows_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with no null in any column and no NaN in any double column."""
    return cleaning.drop_null_rows(energy_reports(spark, data_dir))


def head_sample_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 reports with the smallest ids: a repeatable preview."""
    return profile.head_sample(energy_reports(spark, data_dir), 500, [KEY])


def equal_width_bins_site_eui(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's site energy intensity in one of 50 equal-width bins over its range."""
    df = energy_reports(spark, data_dir).select(KEY, "site_eui")
    return detectors.equal_width_bins(df, "site_eui").select(KEY, "site_eui", "bin")


def histogram_outliers_site_eui(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose site energy intensity falls in an unusually sparse bin of 50 equal-width bins.

    The histogram detector on its own: bins span the column's range, each row gets
    its bin's row count, and the adaptive fence flags rows in bins that are too thin.
    """
    df = energy_reports(spark, data_dir).select(KEY, "site_eui")
    return detectors.histogram_outliers(df, "site_eui").select(KEY, "site_eui", "bin", "n_same")


def standardize_energy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of every measure (null for null or NaN, 0 for a constant column)."""
    from tablescrub.operators.clustering import standardize
    df = energy_reports(spark, data_dir)
    z = standardize(df, MEASURES, prefix="z_")
    return z.select(KEY, *[f"z_{c}" for c in MEASURES])


# Reference queries in DuckDB SQL over a view per table, for comparison in tests.

ADAPTIVE_FENCE_SITE_EUI_SQL = """
WITH v AS (SELECT report_id, CASE WHEN isnan(site_eui) THEN NULL ELSE site_eui END AS x
           FROM energy_reports),
q AS (SELECT quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3, count(*) AS n FROM v),
m(t) AS (SELECT 1.5 + 0.5 * i FROM range(18) r(i)),
c AS (SELECT m.t, count(*) FILTER (WHERE v.x < q.q1 - m.t * (q.q3 - q.q1)
                                   OR v.x > q.q3 + m.t * (q.q3 - q.q1)) AS k, any_value(q.n) AS n
      FROM m, v, q GROUP BY m.t),
pick AS (SELECT coalesce(min(t) FILTER (WHERE k * 50 <= n), 10.0) AS t FROM c)
SELECT v.report_id, v.x AS site_eui, pick.t
FROM v, q, pick
WHERE v.x < q.q1 - pick.t * (q.q3 - q.q1) OR v.x > q.q3 + pick.t * (q.q3 - q.q1)
"""

GROUPED_FENCE_SITE_EUI_BY_PROPERTY_SQL = """
WITH v AS (SELECT report_id, property_type AS g,
                  CASE WHEN isnan(site_eui) THEN NULL ELSE site_eui END AS x FROM energy_reports),
q AS (SELECT g, quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3, count(*) AS n
      FROM v GROUP BY g HAVING count(x) > 0),
m(t) AS (SELECT 1.5 + 0.5 * i FROM range(18) r(i)),
c AS (SELECT q.g, m.t, count(*) FILTER (WHERE v.x < q.q1 - m.t * (q.q3 - q.q1)
                                   OR v.x > q.q3 + m.t * (q.q3 - q.q1)) AS k, any_value(q.n) AS n
      FROM m, q JOIN v ON v.g IS NOT DISTINCT FROM q.g GROUP BY q.g, m.t),
pick AS (SELECT g, coalesce(min(t) FILTER (WHERE k * 50 <= n), 10.0) AS t FROM c GROUP BY g)
SELECT v.report_id, v.g AS property_type, v.x AS site_eui, pick.t
FROM v JOIN q ON v.g IS NOT DISTINCT FROM q.g JOIN pick ON v.g IS NOT DISTINCT FROM pick.g
WHERE v.x < q.q1 - pick.t * (q.q3 - q.q1) OR v.x > q.q3 + pick.t * (q.q3 - q.q1)
"""

QUARTILE_FENCES_ENERGY_REPORTS_SQL = """
WITH v AS (
  SELECT 'floor_area' AS col_name, 0 AS pos, floor_area AS x FROM energy_reports UNION ALL
  SELECT 'site_eui', 1, site_eui FROM energy_reports UNION ALL
  SELECT 'source_eui', 2, source_eui FROM energy_reports UNION ALL
  SELECT 'ghg_tonnes', 3, ghg_tonnes FROM energy_reports UNION ALL
  SELECT 'water_kgal', 4, water_kgal FROM energy_reports UNION ALL
  SELECT 'energy_star_score', 5, CAST(energy_star_score AS DOUBLE) FROM energy_reports),
c AS (SELECT col_name, pos, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM v),
q AS (SELECT col_name, count(x) AS n_values, quantile_disc(x, 0.25) AS q1,
             quantile_disc(x, 0.75) AS q3 FROM c GROUP BY col_name)
SELECT col_name, n_values, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q
"""

NUMERIC_RANGE_ENERGY_REPORTS_SQL = """
WITH v AS (
  SELECT 'reporting_year' AS col_name, CAST(reporting_year AS DOUBLE) AS x FROM energy_reports UNION ALL
  SELECT 'floor_area', floor_area FROM energy_reports UNION ALL
  SELECT 'site_eui', site_eui FROM energy_reports UNION ALL
  SELECT 'source_eui', source_eui FROM energy_reports UNION ALL
  SELECT 'ghg_tonnes', ghg_tonnes FROM energy_reports UNION ALL
  SELECT 'water_kgal', water_kgal FROM energy_reports UNION ALL
  SELECT 'energy_star_score', CAST(energy_star_score AS DOUBLE) FROM energy_reports),
c AS (SELECT col_name, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM v)
SELECT col_name, count(*) AS n_rows, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value
FROM c GROUP BY col_name
"""

DROP_NULL_ROWS_ENERGY_REPORTS_SQL = """
SELECT * FROM energy_reports
WHERE report_id IS NOT NULL AND bbl IS NOT NULL AND property_type IS NOT NULL
  AND reporting_year IS NOT NULL AND energy_star_score IS NOT NULL AND submitted_at IS NOT NULL
  AND floor_area IS NOT NULL AND NOT isnan(floor_area) AND site_eui IS NOT NULL AND NOT isnan(site_eui)
  AND source_eui IS NOT NULL AND NOT isnan(source_eui) AND ghg_tonnes IS NOT NULL
  AND NOT isnan(ghg_tonnes) AND water_kgal IS NOT NULL AND NOT isnan(water_kgal)
"""

HEAD_SAMPLE_ENERGY_REPORTS_SQL = """
SELECT * FROM energy_reports ORDER BY report_id LIMIT 500
"""

EQUAL_WIDTH_BINS_SITE_EUI_SQL = """
WITH v AS (SELECT report_id, site_eui, CASE WHEN isnan(site_eui) THEN NULL ELSE site_eui END AS x
           FROM energy_reports),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v)
SELECT report_id, site_eui,
       CAST(CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0 WHEN x >= hi THEN 49
            ELSE least(greatest(floor((x - lo) / ((hi - lo) / 50.0)), 0), 49) END AS INTEGER) AS bin
FROM v, r
"""

HISTOGRAM_OUTLIERS_SITE_EUI_SQL = """
WITH v AS (SELECT report_id, site_eui, CASE WHEN isnan(site_eui) THEN NULL ELSE site_eui END AS x
           FROM energy_reports),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT report_id, site_eui,
             CAST(CASE WHEN hi = lo THEN 0 WHEN x >= hi THEN 49
                  ELSE least(greatest(floor((x - lo) / ((hi - lo) / 50.0)), 0), 49) END AS INTEGER) AS bin
      FROM v, r WHERE x IS NOT NULL),
f AS (SELECT report_id, site_eui, bin, CAST(count(*) OVER (PARTITION BY bin) AS DOUBLE) AS c FROM b),
q AS (SELECT quantile_disc(c, 0.25) AS q1, quantile_disc(c, 0.75) AS q3, count(*) AS n FROM f),
m(t) AS (SELECT 1.5 + 0.5 * i FROM range(18) r(i)),
k AS (SELECT m.t, count(*) FILTER (WHERE f.c < q.q1 - m.t * (q.q3 - q.q1)) AS k, any_value(q.n) AS n
      FROM m, f, q GROUP BY m.t),
pick AS (SELECT coalesce(min(t) FILTER (WHERE k * 50 <= n), 10.0) AS t FROM k)
SELECT f.report_id, f.site_eui, f.bin, CAST(f.c AS BIGINT) AS n_same
FROM f, q, pick WHERE f.c < q.q1 - pick.t * (q.q3 - q.q1)
"""

STANDARDIZE_ENERGY_REPORTS_SQL = """
WITH v AS (SELECT report_id,
  CASE WHEN isnan(floor_area) THEN NULL ELSE floor_area END AS a,
  CASE WHEN isnan(site_eui) THEN NULL ELSE site_eui END AS b,
  CASE WHEN isnan(source_eui) THEN NULL ELSE source_eui END AS c,
  CASE WHEN isnan(ghg_tonnes) THEN NULL ELSE ghg_tonnes END AS d,
  CASE WHEN isnan(water_kgal) THEN NULL ELSE water_kgal END AS e,
  CAST(energy_star_score AS DOUBLE) AS f FROM energy_reports),
s AS (SELECT avg(a) ma, stddev_samp(a) sa, avg(b) mb, stddev_samp(b) sb, avg(c) mc, stddev_samp(c) sc,
             avg(d) md, stddev_samp(d) sd, avg(e) me, stddev_samp(e) se, avg(f) mf, stddev_samp(f) sf FROM v)
SELECT report_id,
  CASE WHEN a IS NULL THEN NULL WHEN coalesce(sa, 0) = 0 THEN 0.0 ELSE (a - ma) / sa END AS z_floor_area,
  CASE WHEN b IS NULL THEN NULL WHEN coalesce(sb, 0) = 0 THEN 0.0 ELSE (b - mb) / sb END AS z_site_eui,
  CASE WHEN c IS NULL THEN NULL WHEN coalesce(sc, 0) = 0 THEN 0.0 ELSE (c - mc) / sc END AS z_source_eui,
  CASE WHEN d IS NULL THEN NULL WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (d - md) / sd END AS z_ghg_tonnes,
  CASE WHEN e IS NULL THEN NULL WHEN coalesce(se, 0) = 0 THEN 0.0 ELSE (e - me) / se END AS z_water_kgal,
  CASE WHEN f IS NULL THEN NULL WHEN coalesce(sf, 0) = 0 THEN 0.0 ELSE (f - mf) / sf END AS z_energy_star_score
FROM v, s
"""
