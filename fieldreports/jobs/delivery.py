"""Jobs that address, render and queue the weekly messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldreports.functions.text import clean_email as clean_email_expr
from fieldreports.jobs.sql_parts import AREAS, DATA_WEEK
from fieldreports.plans import delivery
from fieldreports.plans.context import RunContext
from fieldreports.session import output_root
from fieldreports.sources.roster import latest_roster_file as latest_roster_file_op
from fieldreports.sources.sinks import read_week, write_week
from fieldreports.spec import DEFAULT_SPEC, ReportSpec


def latest_roster_file(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    exports = RunContext(spark, data_dir, spec).tables.roster_exports
    return latest_roster_file_op(exports, spec.roster_pattern)


def load_roster(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return delivery.current_roster(RunContext(spark, data_dir, spec))


def clean_email(spark: SparkSession, data_dir: str) -> DataFrame:
    roster = RunContext(spark, data_dir).tables.roster_alignment
    return roster.select(
        "level", "level1_code", "level2_code", "level3_code", "email", clean_email_expr("email").alias("email_clean")
    )


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.first_match(RunContext(spark, data_dir).tables.roster_alignment)


def recipients_by_geo_id(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return delivery.recipients_by_geo_id(RunContext(spark, data_dir, spec))


def recipients_by_level(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return delivery.recipients_by_level(RunContext(spark, data_dir, spec))


def render_messages(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return delivery.render_messages(RunContext(spark, data_dir, spec))


def _write_outbox(ctx: RunContext, messages: DataFrame, root: str) -> DataFrame:
    write_week(messages, root, ctx.data_week)
    return read_week(ctx.spark, root, ctx.data_week, messages.schema).select(*delivery.OUTBOX_COLUMNS)


def ranked_outbox(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Ranked-report messages of the week, written partitioned by data week (replacing it)."""
    ctx = RunContext(spark, data_dir, spec)
    return _write_outbox(ctx, delivery.ranked_outbox(ctx), output_root(spark, out_dir) + "/ranked_outbox")


def call_plan_outbox(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Call-plan messages of the week, written partitioned by data week (replacing it)."""
    ctx = RunContext(spark, data_dir, spec)
    return _write_outbox(ctx, delivery.call_plan_outbox(ctx), output_root(spark, out_dir) + "/call_plan_outbox")


def redirect_recipients(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return delivery.redirect_recipients(RunContext(spark, data_dir, spec))


def rehearsal_outbox(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Rehearse the week's mailing: test messages go to an outbox of their own, the real ones stay as they are."""
    ctx = RunContext(spark, data_dir, spec)
    messages = delivery.rehearsal_outbox(ctx)
    root = output_root(spark, out_dir) + "/rehearsal_outbox"
    write_week(messages, root, ctx.data_week)
    return read_week(spark, root, ctx.data_week, messages.schema).select(*messages.columns)


# Reference SQL (DuckDB) stating what each job returns.

LATEST_ROSTER_FILE_SQL = """
SELECT file_name, created_at, line_count FROM (
  SELECT file_name, max(created_at) AS created_at, count(DISTINCT line_no) AS line_count
  FROM roster_exports WHERE regexp_full_match(file_name, 'Field Roster .*\\.csv')
  GROUP BY file_name)
ORDER BY created_at DESC, file_name DESC LIMIT 1"""

CLEAN_EMAIL_SQL = """
SELECT level, level1_code, level2_code, level3_code, email, CASE WHEN length(email) >= 4 THEN email END AS email_clean
FROM roster_alignment"""

_FIRST_MATCH = """first_match AS (
  SELECT level, code, min(email) AS email FROM (
    SELECT level, CASE level WHEN 'Terr' THEN level1_code WHEN 'Dist' THEN level2_code
                             WHEN 'REGN' THEN level3_code END AS code, email
    FROM roster_alignment) WHERE code IS NOT NULL GROUP BY level, code)"""

FIRST_MATCH_SQL = "WITH " + _FIRST_MATCH + """
SELECT level, code, email FROM first_match"""

_RECIPIENTS_BODY = """recipients AS (
  SELECT DISTINCT a.level, a.name AS area, a.number,
    CASE WHEN a.level = 'region' THEN ['region-reports@example.com']
         WHEN f.email IS NOT NULL THEN [f.email] END AS "to",
    CASE WHEN a.level = 'region' THEN ['sales-ops@example.com'] ELSE CAST([] AS VARCHAR[]) END AS cc
  FROM ranked_areas a LEFT JOIN first_match f
    ON f.code = a.number AND f.level = CASE a.level WHEN 'territory' THEN 'Terr' WHEN 'district' THEN 'Dist' END)"""

RECIPIENTS_BY_LEVEL_SQL = "WITH " + _FIRST_MATCH + ",\n" + AREAS + ",\n" + _RECIPIENTS_BODY + """
SELECT level, area, number, "to", cc FROM recipients"""

_RENDERED_BODY = """rendered AS (
  SELECT a.level, a.area,
    replace(replace(t.subject_template, '{' || a.level || '}', a.area), '{data_week}', dw.data_week_label) AS subject,
    replace(replace(replace(t.body_template, '{' || a.level || '}', a.area), '{data_week}', dw.data_week_label),
            chr(10), '') AS body
  FROM (SELECT DISTINCT level, name AS area FROM ranked_areas) a
  JOIN mail_templates t ON t.level = a.level CROSS JOIN dw)"""

_RENDER = DATA_WEEK + ",\n" + AREAS + ",\n" + _RENDERED_BODY

RENDER_MESSAGES_SQL = "WITH " + _RENDER + """
SELECT level, area, subject, body FROM rendered"""

_ARTIFACTS = """artifacts AS (
  SELECT DISTINCT level, name,
    CASE level
      WHEN 'region' THEN 'Field region ' || dw.data_week_label || ' ' || name
      WHEN 'district' THEN 'Field District ' || dw.data_week_label || ' ' || replace(name, '/', '-')
      ELSE 'Field Territory ' || dw.data_week_label || ' ' || replace(parent, '/', '-') || '-' || replace(name, '/', '-')
    END AS attachment
  FROM ranked_areas CROSS JOIN dw)"""

RANKED_OUTBOX_SQL = "WITH " + _RENDER + ",\n" + _FIRST_MATCH + ",\n" + _RECIPIENTS_BODY + ",\n" + _ARTIFACTS + """
SELECT dw.data_week, r.level, r.area, m.subject, m.body, r."to", r.cc, x.attachment
FROM recipients r JOIN rendered m ON m.level = r.level AND m.area = r.area
JOIN artifacts x ON x.level = r.level AND x.name = r.area CROSS JOIN dw
WHERE r."to" IS NOT NULL"""

_BANNER = ("<h3>This email is for testing and is only being sent to these recipients:<ul>"
           "<li>tester1@example.com</li><li>tester2@example.com</li></ul></h3>")

REDIRECT_RECIPIENTS_SQL = "WITH " + _RENDER + ",\n" + _ARTIFACTS + """,
ordinals AS (
  SELECT level, name, parent, dense_rank() OVER (PARTITION BY level, parent ORDER BY name) - 1 AS ordinal
  FROM (SELECT DISTINCT level, name, parent FROM ranked_areas)),
first_district AS (
  SELECT d.name FROM ordinals d JOIN ordinals r ON r.level = 'region' AND r.ordinal = 0 AND d.parent = r.name
  WHERE d.level = 'district' AND d.ordinal = 0),
sample AS (
  SELECT level, name AS area FROM ordinals WHERE level = 'region'
  UNION SELECT 'district', name FROM first_district
  UNION SELECT t.level, t.name FROM ordinals t JOIN first_district f ON t.parent = f.name
  WHERE t.level = 'territory' AND t.ordinal = 0)
SELECT dw.data_week, s.level, s.area, m.subject, '""" + _BANNER + """' || m.body AS body,
  ['tester1@example.com', 'tester2@example.com'] AS "to", CAST([] AS VARCHAR[]) AS cc, x.attachment
FROM sample s JOIN rendered m ON m.level = s.level AND m.area = s.area
JOIN artifacts x ON x.level = s.level AND x.name = s.area CROSS JOIN dw"""
