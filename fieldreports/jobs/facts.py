"""Jobs over the vendor fact deliveries and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from fieldreports.functions.text import week_label as week_label_expr
from fieldreports.jobs.sql_parts import BASKET, DATA_WEEK, RESOLVED
from fieldreports.operators import facts as facts_ops
from fieldreports.operators import weeks
from fieldreports.plans.context import RunContext
from fieldreports.plans.resolved import merge_deliveries
from fieldreports.session import output_root
from fieldreports.sources.sinks import read_table, write_table
from fieldreports.spec import DEFAULT_SPEC, ReportSpec

WEEKLY_SCHEMA = StructType([
    StructField("rel_id", StringType()),
    StructField("product", StringType()),
    StructField("age", IntegerType()),
    StructField("trx", DoubleType()),
    StructField("nrx", DoubleType()),
    StructField("outlets", LongType()),
    StructField("facts", LongType()),
    StructField("week_ending", DateType()),
])

QUARANTINE_SCHEMA = StructType([
    StructField("record_id", LongType()),
    StructField("rel_id", StringType()),
    StructField("product", StringType()),
    StructField("week_ending", DateType()),
    StructField("trx", DoubleType()),
    StructField("reason", StringType()),
])

RESOLVED_COLUMNS = ("record_id", "rel_id", "outlet_id", "product", "week_ending", "trx", "nrx", "loaded_at", "age",
                    "version_count")


def resolved_facts_path(spark: SparkSession, out_dir: str | None = None) -> str:
    return output_root(spark, out_dir) + "/resolved_facts"


def write_resolved_facts(ctx: RunContext, out_dir: str | None = None) -> DataFrame:
    """Merge new deliveries into the resolved table (partitioned by week_ending) and read it back."""
    return merge_deliveries(ctx, resolved_facts_path(ctx.spark, out_dir))


def load_rx_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Resolved fact table: one current row per record_id, latest restatement winning."""
    ctx = RunContext(spark, data_dir, spec)
    return write_resolved_facts(ctx, out_dir).select(*RESOLVED_COLUMNS)


def weekly_prescriber_rx(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Weekly long fact table per (rel_id, product, week_ending) over the lookback span."""
    ctx = RunContext(spark, data_dir, spec)
    weekly = facts_ops.weekly_prescriber_rx(ctx.facts, ctx.data_week, spec.lookback_weeks)
    path = output_root(spark, out_dir) + "/weekly_prescriber_rx"
    write_table(weekly.select(*[f.name for f in WEEKLY_SCHEMA.fields]), path, ("week_ending",), ("rel_id", "product"))
    return read_table(spark, path, WEEKLY_SCHEMA).select(
        "rel_id", "product", "week_ending", "age", "trx", "nrx", "outlets", "facts"
    )


def market_basket(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Resolved facts of the focal market within the lookback span."""
    return RunContext(spark, data_dir, spec).basket


def rx_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Resolved facts failing validation, with the first failed rule, written as their own table."""
    ctx = RunContext(spark, data_dir, spec)
    flagged = facts_ops.quarantine(ctx.facts, ctx.tables.products, ctx.tables.prescribers)
    path = output_root(spark, out_dir) + "/rx_quarantine"
    write_table(flagged, path)
    return read_table(spark, path, QUARANTINE_SCHEMA)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late restatements changed the data, per week of facts."""
    ctx = RunContext(spark, data_dir)
    return facts_ops.restatement_impact(ctx.tables.rx_weekly)


def current_data_week(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = RunContext(spark, data_dir)
    return weeks.current_data_week(ctx.tables.week_calendar)


def week_ages(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    ctx = RunContext(spark, data_dir, spec)
    return weeks.week_ages(weeks.current_data_week(ctx.tables.week_calendar), spec.lookback_weeks, spec.report_weeks)


def ordered_report_months(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = RunContext(spark, data_dir)
    return weeks.ordered_report_months(ctx.tables.report_months)


def month_headers(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Template month headers C1..C12 relabelled with the report months, C1 newest."""
    ctx = RunContext(spark, data_dir, spec)
    return weeks.month_headers(spark, ctx.tables.report_months, spec.focal)


def week_label(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = RunContext(spark, data_dir)
    return ctx.tables.week_calendar.select("week_number", "week_ending", week_label_expr("week_ending").alias("label"))


# Reference SQL (DuckDB) stating what each job returns.


LOAD_RX_DELIVERIES_SQL = "WITH " + RESOLVED + """
SELECT record_id, rel_id, outlet_id, product, week_ending, trx, nrx, loaded_at, age, version_count FROM resolved"""

WEEKLY_PRESCRIBER_RX_SQL = "WITH " + RESOLVED + """
SELECT rel_id, product, week_ending, min(age) AS age, sum(coalesce(trx, 0)) AS trx, sum(coalesce(nrx, 0)) AS nrx,
       count(DISTINCT outlet_id) AS outlets, count(record_id) AS facts
FROM resolved WHERE age BETWEEN 0 AND 103 GROUP BY rel_id, product, week_ending"""

MARKET_BASKET_SQL = "WITH " + BASKET + """
SELECT record_id, rel_id, product, week_ending, age, trx, nrx, is_focal FROM basket"""

RX_QUARANTINE_SQL = "WITH " + RESOLVED + """
SELECT record_id, rel_id, product, week_ending, trx, reason FROM (
  SELECT r.*, CASE
      WHEN r.product NOT IN (SELECT product FROM products WHERE product IS NOT NULL) OR r.product IS NULL
        THEN 'unknown_product'
      WHEN r.rel_id NOT IN (SELECT rel_id FROM prescribers WHERE rel_id IS NOT NULL) OR r.rel_id IS NULL
        THEN 'unknown_prescriber'
      WHEN r.age < 0 THEN 'future_week'
      WHEN isodow(r.week_ending) <> 5 THEN 'not_friday'
      WHEN r.trx IS NULL THEN 'null_trx' END AS reason
  FROM resolved r) WHERE reason IS NOT NULL"""

RESTATEMENT_IMPACT_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) AS first_rn,
         row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS last_rn,
         count(DISTINCT loaded_at) OVER (PARTITION BY record_id) AS versions
  FROM rx_weekly),
pairs AS (
  SELECT f.record_id, l.week_ending, coalesce(l.trx, 0) - coalesce(f.trx, 0) AS change, l.loaded_at AS final_loaded_at,
         date_diff('day', l.week_ending, CAST(timezone('UTC', l.loaded_at) AS DATE)) AS lag
  FROM ranked f JOIN ranked l ON f.record_id = l.record_id AND f.first_rn = 1 AND l.last_rn = 1
  WHERE f.versions > 1)
SELECT week_ending, count(*) AS restated, sum(change) AS trx_change, max(final_loaded_at) AS latest_restated_at,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM pairs GROUP BY week_ending"""

CURRENT_DATA_WEEK_SQL = "WITH " + DATA_WEEK + """
SELECT data_week, data_week_label FROM dw"""

WEEK_AGES_SQL = "WITH " + DATA_WEEK + """
SELECT CAST(a AS INTEGER) AS age, CAST(dw.data_week - INTERVAL (7 * a) DAY AS DATE) AS week_ending,
       CAST(52 - a AS INTEGER) AS week_number,
       strftime(CAST(dw.data_week - INTERVAL (7 * a) DAY AS DATE), '%Y%m') AS month, a < 52 AS in_report_year
FROM dw, range(0, 104) t(a)"""

ORDERED_REPORT_MONTHS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position, month
FROM (SELECT DISTINCT month FROM report_months WHERE month IS NOT NULL)"""

MONTH_HEADERS_SQL = """WITH months AS (
  SELECT row_number() OVER (ORDER BY month) - 1 AS idx, month FROM (SELECT DISTINCT month FROM report_months))
SELECT CAST(n AS INTEGER) AS n, 'INHAVIA C' || n AS header, m.month, 'INHAVIA ' || m.month AS label
FROM range(1, 13) t(n) LEFT JOIN months m ON m.idx = 12 - n"""

WEEK_LABEL_SQL = """
SELECT week_number, week_ending,
       substr(week_ending, 1, 4) || '-' || substr(week_ending, 5, 2) || '-' || substr(week_ending, 7, 2) AS label
FROM week_calendar"""
