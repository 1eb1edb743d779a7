"""Data-quality and compliance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldreports.jobs.sql_parts import BASKET
from fieldreports.plans import quality
from fieldreports.plans.context import RunContext
from fieldreports.spec import DEFAULT_SPEC, ReportSpec


def pdrp_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pdrp_conflicts(RunContext(spark, data_dir))


def unmatched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_calls(RunContext(spark, data_dir))


def unaligned_writers(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return quality.unaligned_writers(RunContext(spark, data_dir, spec))


# Reference SQL (DuckDB) stating what each job returns.

PDRP_CONFLICTS_SQL = """
SELECT p.rel_id, p.pdrp_indicator AS master_flag, c.pdrp_indicator AS plan_flag,
  CASE WHEN coalesce(p.pdrp_indicator = 'Y', false) AND NOT coalesce(c.pdrp_indicator = 'Y', false) THEN 'master'
       WHEN coalesce(c.pdrp_indicator = 'Y', false) AND NOT coalesce(p.pdrp_indicator = 'Y', false) THEN 'plan'
       ELSE 'neither' END AS restricted_in
FROM prescribers p JOIN call_plan c ON c.rel_id = p.rel_id
WHERE p.pdrp_indicator IS DISTINCT FROM c.pdrp_indicator"""

UNMATCHED_CALLS_SQL = """
SELECT territory, call_status, count(DISTINCT call_id) AS calls, count(DISTINCT account_id) AS accounts,
  min(call_date_time) AS first_call, max(call_date_time) AS last_call
FROM call_log WHERE account_id NOT IN (SELECT rel_id FROM prescribers WHERE rel_id IS NOT NULL)
GROUP BY territory, call_status"""

UNALIGNED_WRITERS_SQL = "WITH " + BASKET + """,
writers AS (
  SELECT rel_id, sum(coalesce(trx, 0)) AS market_trx FROM basket WHERE age BETWEEN 0 AND 51
  GROUP BY rel_id HAVING sum(coalesce(trx, 0)) > 0),
placed AS (
  SELECT p.rel_id, p.zip, CASE WHEN length(p.zip) >= 5 THEN substr(p.zip, 1, 5) END AS zip5, z.zip AS matched,
         z.territory
  FROM prescribers p LEFT JOIN zip_alignment z ON z.zip = CASE WHEN length(p.zip) >= 5 THEN substr(p.zip, 1, 5) END)
SELECT rel_id, zip, zip5,
  CASE WHEN zip IS NULL THEN 'no_zip' WHEN length(zip) < 5 THEN 'short_zip' WHEN matched IS NULL THEN 'unknown_zip'
       ELSE 'unassigned_zip' END AS reason, market_trx
FROM placed JOIN writers USING (rel_id)
WHERE matched IS NULL OR territory = '*Unassigned'"""
