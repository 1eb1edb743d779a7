"""Jobs over the sales geography and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldreports.functions.text import text_guard as text_guard_expr
from fieldreports.jobs.sql_parts import ALIGNED, AREAS, DATA_WEEK
from fieldreports.operators import geography as geo
from fieldreports.plans import delivery
from fieldreports.plans.context import RunContext
from fieldreports.spec import DEFAULT_SPEC, ReportSpec


def align_by_zip(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    t = RunContext(spark, data_dir, spec).tables
    return geo.align_by_zip(t.prescribers, t.zip_alignment, spec.unassigned)


def distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.distinct_areas(RunContext(spark, data_dir).tables.zip_alignment)


def assigned_areas(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return geo.assigned_areas(RunContext(spark, data_dir, spec).tables.zip_alignment, spec.unassigned)


def area_ordinals(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return geo.area_ordinals(RunContext(spark, data_dir, spec).tables.zip_alignment, spec.unassigned)


def safe_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.safe_names(RunContext(spark, data_dir))


def artifact_names(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return delivery.artifact_names(RunContext(spark, data_dir, spec))


def text_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RunContext(spark, data_dir).tables
    return t.prescribers.select(
        "rel_id", text_guard_expr("zip").alias("zip_text"), text_guard_expr("npi").alias("npi_text")
    )


# Reference SQL (DuckDB) stating what each job returns.

ALIGN_BY_ZIP_SQL = "WITH " + ALIGNED + """
SELECT rel_id, zip5, region, reg_number, district, dist_number, territory, terr_number FROM aligned"""

DISTINCT_AREAS_SQL = "WITH " + AREAS + """
SELECT level, name, number, parent FROM areas"""

ASSIGNED_AREAS_SQL = "WITH " + AREAS + """
SELECT 'ranked' AS report, level, name, number FROM ranked_areas
UNION SELECT 'call_plan', level, name, number FROM plan_areas"""

AREA_ORDINALS_SQL = "WITH " + AREAS + """
SELECT level, name, parent,
       CAST(dense_rank() OVER (PARTITION BY level, parent ORDER BY name) - 1 AS INTEGER) AS ordinal
FROM (SELECT DISTINCT level, name, parent FROM ranked_areas)"""

SAFE_NAME_SQL = "WITH " + AREAS + """
SELECT DISTINCT level, name, CASE WHEN level = 'region' THEN name ELSE replace(name, '/', '-') END AS label
FROM areas"""

ARTIFACT_NAMES_SQL = "WITH " + DATA_WEEK + ", " + AREAS + """
SELECT DISTINCT 'ranked' AS report, level, name,
  CASE level
    WHEN 'region' THEN 'Field region ' || dw.data_week_label || ' ' || name
    WHEN 'district' THEN 'Field District ' || dw.data_week_label || ' ' || replace(name, '/', '-')
    ELSE 'Field Territory ' || dw.data_week_label || ' ' || replace(parent, '/', '-') || '-' || replace(name, '/', '-')
  END AS artifact_name
FROM ranked_areas CROSS JOIN dw
UNION ALL
SELECT DISTINCT 'call_plan', level, name, level || '-' || name || '-' || dw.data_week_label FROM plan_areas CROSS JOIN dw
UNION ALL
SELECT 'call_plan', 'national', NULL, 'national-' || data_week_label FROM dw"""

TEXT_GUARD_SQL = """
SELECT rel_id, '''' || zip AS zip_text, '''' || npi AS npi_text FROM prescribers"""
