"""Streaming jobs: resolved facts and call counts kept current from their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldreports.operators import weeks
from fieldreports.sources.tables import load_tables
from fieldreports.spec import DEFAULT_SPEC, ReportSpec
from fieldreports.streaming import call_counts as calls_stream
from fieldreports.streaming import call_changes, rx_deliveries


def stream_rx_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the delivery stream over what is available and return the resolved facts it maintains."""
    data_week = weeks.resolve_data_week(load_tables(spark, data_dir).week_calendar)
    table = rx_deliveries.run_stream(spark, data_dir, out_dir, max_files_per_trigger)
    return rx_deliveries.read_resolved(spark, table, data_week)


def stream_call_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       spec: ReportSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the call stream over what is available and return the 13-week counts it maintains."""
    data_week = weeks.resolve_data_week(load_tables(spark, data_dir).week_calendar)
    table = calls_stream.run_stream(spark, data_dir, spec, out_dir, max_files_per_trigger)
    return calls_stream.read_counts(spark, table, data_week, spec)


def stream_call_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the CRM's changes into the call log and return the calls as they are now."""
    return call_changes.read_calls(spark, call_changes.run_stream(spark, data_dir, out_dir, max_files_per_trigger))


# Reference SQL (DuckDB).

STREAM_CALL_CHANGES_SQL = """WITH versions AS (
  SELECT call_id, account_id, call_status, call_activity_type, call_date_time, territory, rep_id, changed_at, change_id, deleted
  FROM (SELECT DISTINCT * FROM call_changes)
  UNION ALL
  SELECT call_id, account_id, call_status, call_activity_type, call_date_time, territory, rep_id, NULL, NULL, false FROM call_log),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) AS place,
         count(change_id) OVER (PARTITION BY call_id) AS changes
  FROM versions)
SELECT call_id, account_id, call_status, call_activity_type, call_date_time, territory, rep_id, changed_at, changes
FROM latest WHERE place = 1 AND NOT deleted"""
