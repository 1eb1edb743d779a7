"""The data week, week ages and report months.

The data week comes from the week calendar (week number 52), never from the
facts, so late or future deliveries cannot move it.  It is resolved once per
run into a Python date: every week filter then becomes a literal date range
on ``week_ending`` that reaches the Parquet scan and prunes partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreports.functions.text import date_label, parse_yyyymmdd, yyyymm
from fieldreports.operators.joins import dimension

DATA_WEEK_NUMBER = 52


def current_data_week(week_calendar: DataFrame, week_number: int = DATA_WEEK_NUMBER) -> DataFrame:
    """One row (data_week, data_week_label) from the calendar's week ``week_number``; empty if absent."""
    return (
        week_calendar.where(F.col("week_number") == F.lit(float(week_number)))
        .select(parse_yyyymmdd("week_ending").alias("data_week"))
        .select("data_week", date_label("data_week").alias("data_week_label"))
    )


def resolve_data_week(week_calendar: DataFrame, week_number: int = DATA_WEEK_NUMBER) -> dt.date:
    """The data week as a date (a single value from a fixed 52-row table)."""
    rows = current_data_week(week_calendar, week_number).select("data_week").distinct().collect()
    if len(rows) != 1 or rows[0][0] is None:
        raise ValueError(f"the week calendar has no single valid week {week_number}")
    return rows[0][0]


def week_start(data_week: dt.date, age: int) -> dt.date:
    """Earliest date whose age (whole weeks before the data week) is ``age``."""
    return data_week - dt.timedelta(days=7 * age + 6)


def week_end(data_week: dt.date, age: int) -> dt.date:
    """Latest date whose age is ``age``."""
    return data_week - dt.timedelta(days=7 * age)


def age_of(week_ending: Column | str, data_week: dt.date) -> Column:
    """Whole weeks from a week ending to the data week, rounded down; negative for later weeks."""
    col = F.col(week_ending) if isinstance(week_ending, str) else week_ending
    return F.floor(F.datediff(F.lit(data_week), col) / F.lit(7)).cast("int")


def ages_between(week_ending: Column | str, data_week: dt.date, lo: int, hi: int) -> Column:
    """Predicate ``lo <= age <= hi`` written on the date itself so it pushes down to the scan."""
    col = F.col(week_ending) if isinstance(week_ending, str) else week_ending
    return col.between(F.lit(week_start(data_week, hi)), F.lit(week_end(data_week, lo)))


def week_ages(data_week_frame: DataFrame, weeks: int = 104, report_weeks: int = 52) -> DataFrame:
    """One row per age 0..weeks-1 with its week ending, calendar week number and month."""
    return (
        data_week_frame.select("data_week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("age"))
        .select(
            F.col("age").cast("int").alias("age"),
            F.date_sub("data_week", F.col("age") * 7).alias("week_ending"),
            (F.lit(DATA_WEEK_NUMBER) - F.col("age")).cast("int").alias("week_number"),
        )
        .select(
            "age",
            "week_ending",
            "week_number",
            yyyymm("week_ending").alias("month"),
            (F.col("age") < F.lit(report_weeks)).alias("in_report_year"),
        )
    )


def ordered_report_months(report_months: DataFrame) -> DataFrame:
    """Distinct report months ascending, numbered from 1 (a fixed twelve-row table)."""
    distinct = report_months.select("month").where(F.col("month").isNotNull()).distinct()
    return distinct.select(
        F.row_number().over(Window.orderBy("month")).cast("int").alias("position"), "month"
    )


def report_month_list(report_months: DataFrame) -> list[str]:
    """Report months ascending; they name the monthly columns, so these twelve values reach the Spark driver."""
    return [r["month"] for r in ordered_report_months(report_months).orderBy("position").collect()]


def month_headers(spark: SparkSession, months: DataFrame, focal: str, count: int = 12) -> DataFrame:
    """Relabel template headers '<focal> C1'..'<focal> C<count>' with months, C1 newest."""
    headers = spark.range(1, count + 1).select(
        F.col("id").cast("int").alias("n"),
        F.concat(F.lit(f"{focal} C"), F.col("id").cast("string")).alias("header"),
    )
    return month_relabel(headers, months, count)


def month_relabel(headers: DataFrame, months: DataFrame, count: int = 12) -> DataFrame:
    """Map header 'Cn' (either case) to the month at zero-based index ``count - n``."""
    parsed = headers.select(
        "n",
        "header",
        F.regexp_extract("header", r"^(.*) [cC]\d+$", 1).alias("_product"),
        F.regexp_extract("header", r"[cC](\d+)$", 1).cast("int").alias("_idx"),
    )
    ordered = ordered_report_months(months)
    joined = parsed.join(
        dimension(ordered), (F.lit(count) - F.col("_idx") + F.lit(1)) == ordered["position"], "left"
    )
    return joined.select(
        "n",
        "header",
        "month",
        F.concat(F.col("_product"), F.lit(" "), F.col("month")).alias("label"),
    )
