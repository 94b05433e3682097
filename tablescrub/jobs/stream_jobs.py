"""Streaming jobs: each reads a table as a stream, drains it and returns the sink's contents.

With a lasting state folder, a job that runs again takes up only what has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescrub.jobs import rentals, service_calls
from tablescrub.session import state_folder
from tablescrub.sources.tables import read_table, table_path
from tablescrub.streaming import streams


def _schema(spark, data_dir, name):
    return read_table(spark, data_dir, name).schema


def stream_clean_rental_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rental deliveries as they arrive, appending cleaned rows to a Parquet table."""
    work = state_folder(spark, "stream_clean_rental_comps", data_dir)
    source = streams.read_stream(spark, table_path(data_dir, rentals.TABLE),
                                 _schema(spark, data_dir, rentals.TABLE))
    cleaned = streams.clean_stream(source, rentals.AMOUNTS, rentals.TEXT)
    streams.append_parquet(cleaned, f"{work}/cleaned", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/cleaned")


def stream_missing_by_day_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, rows, real nulls and disguised missing values of borough and zip as calls stream in."""
    work = state_folder(spark, "stream_missing_by_day", data_dir)
    source = streams.read_stream(spark, table_path(data_dir, service_calls.TABLE),
                                 _schema(spark, data_dir, service_calls.TABLE))
    tallies = streams.missing_by_day(source, "opened_at", ["borough", "incident_zip"])
    current = streams.upsert_batches(tallies, f"{work}/tallies", f"{work}/checkpoint", ["day", "col_name"])
    return current.select("day", "col_name", "n_rows", "n_null", "n_disguised")


def stream_quarantine_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed landed lines as they stream in, headers arriving in any order."""
    work = state_folder(spark, "stream_quarantine_tsv_lines", data_dir)
    lines = streams.read_stream(spark, table_path(data_dir, "tsv_lines"), _schema(spark, data_dir, "tsv_lines"))
    return streams.quarantine_lines(lines, work, f"{work}/checkpoint")


STREAM_MISSING_BY_DAY_SERVICE_CALLS_SQL = r"""
WITH v AS (
  SELECT CAST(opened_at AS DATE) AS day, 'borough' AS col_name, borough AS x FROM service_calls UNION ALL
  SELECT CAST(opened_at AS DATE), 'incident_zip', incident_zip FROM service_calls)
SELECT day, col_name, count(*) AS n_rows, count(*) FILTER (WHERE x IS NULL) AS n_null,
       count(*) FILTER (WHERE lower(trim(x, ' ')) IN ('', 'nan', 'n/a', 'none', 'n\a')) AS n_disguised
FROM v GROUP BY ALL
"""
