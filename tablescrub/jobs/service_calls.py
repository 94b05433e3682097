"""Jobs over service requests: missing text, profiles, frequencies and resolution-time fences.

The density clustering of their locations is in :mod:`tablescrub.jobs.geo_jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.text import parse_numeric_text
from tablescrub.operators import cleaning, detectors, fences, geo, profile
from tablescrub.sources.tables import read_table

TABLE = "service_calls"
KEY = "call_id"
# Text columns of a request, in schema order.
TEXT_COLUMNS = ("agency", "complaint_type", "descriptor", "borough", "incident_zip", "resolution_hours")


def service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def fill_null_strings_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null text replaced by a sentinel so that missing is its own category."""
    return cleaning.fill_null_strings(service_calls(spark, data_dir), TEXT_COLUMNS)


def drop_null_strings_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without a null in any text column (nulls in times or coordinates are kept)."""
    return cleaning.drop_null_strings(service_calls(spark, data_dir), TEXT_COLUMNS)


def length_outliers_service_call_descriptor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose full complaint descriptor is unusually short or long."""
    df = read_table(spark, data_dir, "call_descriptors").select(KEY, "descriptor")
    out = detectors.length_outliers(df, "descriptor", length_col="desc_length")
    return out.select(KEY, "descriptor", F.col("desc_length").cast("int"))


def approx_distinct_counts_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every column (HyperLogLog++; small counts exact)."""
    return profile.approx_distinct_counts(service_calls(spark, data_dir))


def valid_coordinates_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with usable coordinates for the geographic job."""
    df = service_calls(spark, data_dir).select(KEY, "latitude", "longitude")
    return geo.valid_coordinates(df, "latitude", "longitude")


def attach_frequency_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with the number of requests sharing its exact complaint type."""
    df = service_calls(spark, data_dir).select(KEY, "complaint_type")
    return detectors.attach_frequency(df, "complaint_type").select(KEY, "complaint_type", "n_same")


def resolution_hours_fence_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose stated resolution time is abnormal for their complaint type."""
    df = service_calls(spark, data_dir).select(
        KEY, "complaint_type", parse_numeric_text(F.col("resolution_hours")).alias("resolution_hours"))
    return fences.adaptive_fence(df, "resolution_hours", keys=["complaint_type"]).select(
        KEY, "complaint_type", "resolution_hours", "t")


FILL_NULL_STRINGS_SERVICE_CALLS_SQL = """
SELECT call_id, opened_at, closed_at, coalesce(agency, 'NONE_VALUE_') AS agency,
       coalesce(complaint_type, 'NONE_VALUE_') AS complaint_type,
       coalesce(descriptor, 'NONE_VALUE_') AS descriptor, coalesce(borough, 'NONE_VALUE_') AS borough,
       coalesce(incident_zip, 'NONE_VALUE_') AS incident_zip, latitude, longitude,
       coalesce(resolution_hours, 'NONE_VALUE_') AS resolution_hours
FROM service_calls
"""

DROP_NULL_STRINGS_SERVICE_CALLS_SQL = """
SELECT * FROM service_calls
WHERE agency IS NOT NULL AND complaint_type IS NOT NULL AND descriptor IS NOT NULL
  AND borough IS NOT NULL AND incident_zip IS NOT NULL AND resolution_hours IS NOT NULL
"""

VALID_COORDINATES_SERVICE_CALLS_SQL = """
SELECT call_id, latitude, longitude FROM service_calls
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude <> 0 AND longitude <> 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

ATTACH_FREQUENCY_COMPLAINT_TYPE_SQL = """
SELECT call_id, complaint_type, count(*) OVER (PARTITION BY complaint_type) AS n_same
FROM service_calls WHERE complaint_type IS NOT NULL
"""
