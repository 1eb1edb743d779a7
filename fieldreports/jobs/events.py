"""Jobs over group events of the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.operators import events
from fieldreports.session import output_root
from fieldreports.sources.sinks import write_table
from fieldreports.sources.tables import load_tables


def group_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every group event with its attendees; records that belong to none are written to ``unplaced_attendees``."""
    calls = load_tables(spark, data_dir).call_log
    traced = events.trace_calls(calls).checkpoint()
    write_table(traced.where(F.col("reason").isNotNull()).select("call_id", "reason"), output_root(spark, out_dir) + "/unplaced_attendees")
    return events.group_events(calls, traced)


GROUP_EVENTS_SQL = """WITH RECURSIVE chain AS (
  SELECT call_id, call_id AS event_id, 0 AS depth FROM call_log WHERE parent_call_id IS NULL
  UNION ALL
  SELECT c.call_id, p.event_id, p.depth + 1 FROM call_log c JOIN chain p ON c.parent_call_id = p.call_id)
SELECT e.call_id, e.call_activity_type, e.call_date_time, e.territory, count(*) AS attendees,
  count(*) FILTER (WHERE a.call_status = 'Submitted') AS recorded, count(DISTINCT a.account_id) AS accounts, max(c.depth) AS depth
FROM chain c JOIN call_log a ON a.call_id = c.call_id JOIN call_log e ON e.call_id = c.event_id
WHERE c.depth > 0 GROUP BY ALL"""
