"""Prescriber metrics: trailing totals, months, share, trends, ranks, deciles, new writers.

Facts are first summed to one row per prescriber and week (partial
aggregation on the map side absorbs a prescriber who writes a tenth of all
rows), then to one row per prescriber, where every measure is a conditional
sum of the same weekly rows: a single pass computes totals, the twelve month
columns and both trend sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreports.functions.text import date_label, yyyymm
from fieldreports.operators.geography import LEVELS, area_struct_array
from fieldreports.operators.ordering import rank_within, sum_before
from fieldreports.operators.weeks import age_of
from fieldreports.spec import ReportSpec

_DEC = "decimal(24,3)"


def _trx0(col: str = "trx") -> Column:
    return F.coalesce(F.col(col), F.lit(0.0))


def exact_sum(value: Column | str) -> Column:
    """Sum of prescriptions in thousandths, so that equal totals are equal whatever order rows arrive in."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value.cast("decimal(18,3)")).cast("double")


def prescriber_weeks(market_facts: DataFrame, data_week: dt.date) -> DataFrame:
    """Market facts summed per (rel_id, week_ending), the intermediate every metric reads.

    Columns: focal_trx, focal_nrx and market_trx (NULL counted as 0), the
    number of market and focal facts, and the week's age.
    """
    focal = F.col("is_focal")
    return market_facts.groupBy("rel_id", "week_ending").agg(
        F.coalesce(exact_sum(F.when(focal, _trx0())), F.lit(0.0)).alias("focal_trx"),
        F.coalesce(exact_sum(F.when(focal, _trx0("nrx"))), F.lit(0.0)).alias("focal_nrx"),
        exact_sum(_trx0()).alias("market_trx"),
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(focal, F.lit(1))).alias("focal_facts"),
    ).withColumn("age", age_of("week_ending", data_week))


def _sum_when(cond: Column, value: str) -> Column:
    return F.coalesce(exact_sum(F.when(cond, F.col(value))), F.lit(0.0))


def prescriber_metrics(weeks: DataFrame, months: list[str], spec: ReportSpec) -> DataFrame:
    """One row per prescriber with a market fact in the report year.

    Columns: focal_trx, market_trx, focal_trx_this_week, focal_<month> for each
    report month, and the recent and prior sums both trends compare.
    """
    year = F.col("age").between(0, spec.report_weeks - 1)
    recent = F.col("age").between(0, spec.recent_weeks - 1)
    prior = F.col("age").between(spec.recent_weeks, spec.report_weeks - 1)
    month = yyyymm("week_ending")
    aggs = [
        F.sum(F.when(year, F.col("facts"))).alias("_year_facts"),
        _sum_when(year, "focal_trx").alias("focal_trx"),
        _sum_when(year, "market_trx").alias("market_trx"),
        _sum_when(F.col("age") == 0, "focal_trx").alias("focal_trx_this_week"),
        *[_sum_when(year & (month == F.lit(m)), "focal_trx").alias(f"focal_{m}") for m in months],
        _sum_when(recent, "focal_trx").alias("recent_focal"),
        _sum_when(prior, "focal_trx").alias("prior_focal"),
        _sum_when(recent, "market_trx").alias("recent_market"),
        _sum_when(prior, "market_trx").alias("prior_market"),
    ]
    return weeks.groupBy("rel_id").agg(*aggs).where(F.col("_year_facts") > 0).drop("_year_facts")


def trend_label(recent: Column, prior: Column, spec: ReportSpec) -> Column:
    """Recent average against prior average with a band, in exact decimal arithmetic.

    With sums c over r weeks and p over q weeks rounded to three decimals:
    c <= 0 is Gone; 100*q*c >= r*(100+band)*p is Growing;
    100*q*c <= r*(100-band)*p is Declining; anything else is Flat.
    """
    r, q, b = spec.recent_weeks, spec.prior_weeks, spec.trend_band_pct
    c = F.round(recent, 3).cast(_DEC)
    p = F.round(prior, 3).cast(_DEC)
    lhs = c * F.lit(100 * q)
    return (
        F.when(c <= 0, F.lit("Gone"))
        .when(lhs >= p * F.lit(r * (100 + b)), F.lit("Growing"))
        .when(lhs <= p * F.lit(r * (100 - b)), F.lit("Declining"))
        .otherwise(F.lit("Flat"))
    )


def with_share_and_trends(metrics: DataFrame, spec: ReportSpec) -> DataFrame:
    return metrics.withColumn("share", F.try_divide(F.col("focal_trx"), F.col("market_trx"))).withColumn(
        "trend", trend_label(F.col("recent_focal"), F.col("prior_focal"), spec)
    ).withColumn("trend_market", trend_label(F.col("recent_market"), F.col("prior_market"), spec))


def geo_ranks(aligned: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Ranks by focal_trx, descending, within each level's area; only focal_trx > 0 is ranked.

    All levels are ranked in one pass: rows are fanned out to (level, area),
    ranked by the range-partitioned operator, and folded back per prescriber.
    Input needs rel_id, focal_trx and one column per level.
    """
    writers = aligned.where(F.col("focal_trx") > 0).select(
        "rel_id", "focal_trx", F.inline(area_struct_array(levels))
    )
    ranked = rank_within(writers, ["level", "area"], "focal_trx", "rank", tiebreak="rel_id")
    return ranked.groupBy("rel_id").agg(
        *[F.max(F.when(F.col("level") == lv, F.col("rank"))).cast("int").alias(_rank_col(lv)) for lv in levels]
    )


def _rank_col(level: str) -> str:
    return {"territory": "terr_rank", "district": "district_rank", "region": "region_rank"}[level]


def market_deciles(totals: DataFrame) -> DataFrame:
    """Volume deciles by market_trx: 10 for the heaviest writers, 1 the lightest, 0 non-writers.

    The running sum over all writers in volume order uses the range-partitioned
    operator, so no single task sorts every writer.  The floor is computed in
    exact decimals: decile = 10 - floor(10 * before / total).
    """
    writers = totals.where(F.col("market_trx") > 0).select("rel_id", "market_trx")
    ordered = sum_before(
        writers, [], [F.col("market_trx").desc(), F.col("rel_id").asc()], "market_trx", "_before",
        total_out="_total",
    )
    before = F.round("_before", 3).cast(_DEC)
    total = F.round("_total", 3).cast(_DEC)
    ten_before = before * F.lit(10)
    q = F.floor(F.try_divide(ten_before, total)).cast("long")
    q_exact = F.when(q.cast(_DEC) * total > ten_before, q - 1).otherwise(q)
    scored = ordered.select("rel_id", (F.lit(10) - q_exact).cast("int").alias("decile"))
    return totals.select("rel_id", "market_trx").join(scored, "rel_id", "left").select(
        "rel_id", "market_trx", F.coalesce("decile", F.lit(0)).alias("decile")
    )


def new_writers(weeks: DataFrame, spec: ReportSpec) -> DataFrame:
    """Prescribers whose first focal week in the lookback span is the data week.

    New: summed focal TRx at age 0 is at least 1 and no week of ages
    1..lookback-1 sums above 0.  Reads prescriber_weeks; returns rel_id and
    focal_trx_this_week.
    """
    focal = weeks.where((F.col("focal_facts") > 0) & F.col("age").between(0, spec.lookback_weeks - 1))
    weekly = focal.groupBy("rel_id", "age").agg(F.sum("focal_trx").alias("week_trx"))
    per = weekly.groupBy("rel_id").agg(
        F.sum(F.when(F.col("age") == 0, F.col("week_trx"))).alias("focal_trx_this_week"),
        F.max(F.when(F.col("age") >= 1, F.col("week_trx"))).alias("_prior_max"),
    )
    return per.where(
        (F.col("focal_trx_this_week") >= 1) & (F.col("_prior_max").isNull() | (F.col("_prior_max") <= 0))
    ).select("rel_id", "focal_trx_this_week")


def recent_rx_summary(weeks: DataFrame, spec: ReportSpec) -> DataFrame:
    """13-week focal summary per prescriber: TRx, NRx, first and last active week, TRx this week."""
    recent = weeks.where((F.col("focal_facts") > 0) & F.col("age").between(0, spec.recent_weeks - 1))
    active = F.col("focal_trx") > 0
    return recent.groupBy("rel_id").agg(
        exact_sum("focal_trx").alias("trx"),
        exact_sum("focal_nrx").alias("nrx"),
        F.min(F.when(active, F.col("week_ending"))).alias("_first"),
        F.max(F.when(active, F.col("week_ending"))).alias("_last"),
        F.coalesce(exact_sum(F.when(F.col("age") == 0, F.col("focal_trx"))), F.lit(0.0)).alias("trx_this_week"),
    ).select(
        "rel_id", "trx", "nrx", date_label("_first").alias("first_week"), date_label("_last").alias("last_week"),
        "trx_this_week",
    )
