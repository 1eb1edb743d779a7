"""CRM call counts and call data-quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreports.spec import ReportSpec


def call_window(data_week: dt.date, days: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range of the ``days`` calendar days ending on the data week."""
    start = dt.datetime.combine(data_week - dt.timedelta(days=days - 1), dt.time())
    end = dt.datetime.combine(data_week + dt.timedelta(days=1), dt.time())
    return start, end


def call_counts(call_log: DataFrame, data_week: dt.date, spec: ReportSpec) -> DataFrame:
    """Distinct submitted calls per account in the window ending on the data week.

    The window is a literal timestamp range on ``call_date_time`` so the
    predicate reaches the Parquet scan; NULL times never match.
    """
    start, end = call_window(data_week, spec.call_window_days)
    ts = F.col("call_date_time")
    counted = call_log.where(
        (F.col("call_status") == F.lit(spec.call_status))
        & (ts >= F.lit(start).cast("timestamp_ntz"))
        & (ts < F.lit(end).cast("timestamp_ntz"))
    )
    return counted.groupBy("account_id").agg(F.count_distinct("call_id").alias("calls"))


def attach_calls(detail: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join of call counts on rel_id; no counted call gives NULL, not 0."""
    keyed = counts.select(F.col("account_id").alias("_account"), "calls")
    return detail.join(keyed, detail["rel_id"] == keyed["_account"], "left").drop("_account")


def unmatched_calls(call_log: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Calls whose account matches no prescriber, per rep territory and call status."""
    orphans = call_log.join(
        prescribers.select(F.col("rel_id").alias("account_id")), "account_id", "left_anti"
    )
    return orphans.groupBy("territory", "call_status").agg(
        F.count_distinct("call_id").alias("calls"),
        F.count_distinct("account_id").alias("accounts"),
        F.min("call_date_time").alias("first_call"),
        F.max("call_date_time").alias("last_call"),
    )
