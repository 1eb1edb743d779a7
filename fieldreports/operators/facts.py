"""Resolving vendor deliveries and shaping the weekly fact table.

The vendor restates facts by re-sending a ``record_id`` with a later
``loaded_at`` and sometimes sends a row twice.  Resolution keeps, per
``record_id``, the row with the greatest ``loaded_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldreports.functions.text import utc_date
from fieldreports.operators.joins import dimension
from fieldreports.operators.weeks import age_of, ages_between
from fieldreports.spec import ReportSpec

FACT_COLUMNS = ("record_id", "rel_id", "outlet_id", "product", "week_ending", "trx", "nrx", "loaded_at")


def resolve_deliveries(rx_weekly: DataFrame, data_week: dt.date, tasks: int | None = None) -> DataFrame:
    """One current row per record_id (latest ``loaded_at`` wins) with age and version count.

    One shuffle on record_id and one sort by (record_id, loaded_at desc) serve
    both windows: the first row is the latest version, and the set of load
    times gives the version count (verbatim copies count once).  A record's
    versions are its restatements, so each window group stays small.  ``tasks``
    fixes how many tasks share the sort, so that each can hold its part in memory.
    """
    if tasks:
        rx_weekly = rx_weekly.select(*FACT_COLUMNS).repartition(tasks, "record_id")
    by_record = Window.partitionBy("record_id")
    newest_first = by_record.orderBy(F.col("loaded_at").desc())
    ranked = rx_weekly.select(
        *FACT_COLUMNS,
        F.row_number().over(newest_first).alias("_n"),
        F.size(F.collect_set("loaded_at").over(by_record)).cast("int").alias("version_count"),
    )
    return ranked.where(F.col("_n") == 1).select(
        *FACT_COLUMNS, age_of("week_ending", data_week).alias("age"), "version_count"
    )


def facts_in_ages(facts: DataFrame, data_week: dt.date, lo: int, hi: int) -> DataFrame:
    """Facts whose age lies in [lo, hi]."""
    return facts.where(ages_between("week_ending", data_week, lo, hi))


def weekly_prescriber_rx(facts: DataFrame, data_week: dt.date, weeks: int = 104) -> DataFrame:
    """One row per (rel_id, product, week_ending) over ages 0..weeks-1; NULL counts as 0."""
    kept = facts_in_ages(facts, data_week, 0, weeks - 1)
    return (
        kept.groupBy("rel_id", "product", "week_ending")
        .agg(
            F.sum(F.coalesce("trx", F.lit(0.0))).alias("trx"),
            F.sum(F.coalesce("nrx", F.lit(0.0))).alias("nrx"),
            F.count_distinct("outlet_id").alias("outlets"),
            F.count("record_id").alias("facts"),
        )
        .select(
            "rel_id",
            "product",
            "week_ending",
            age_of("week_ending", data_week).alias("age"),
            "trx",
            "nrx",
            "outlets",
            "facts",
        )
    )


def market_basket(facts: DataFrame, data_week: dt.date, spec: ReportSpec) -> DataFrame:
    """Facts of the focal brand's market within the lookback span, flagged when focal."""
    kept = facts_in_ages(facts, data_week, 0, spec.lookback_weeks - 1).where(
        F.col("product").isin(*spec.market)
    )
    return kept.select(
        "record_id",
        "rel_id",
        "product",
        "week_ending",
        age_of("week_ending", data_week).alias("age"),
        "trx",
        "nrx",
        (F.col("product") == F.lit(spec.focal)).alias("is_focal"),
    )


QUARANTINE_RULES = ("unknown_product", "unknown_prescriber", "future_week", "not_friday", "null_trx")


def quarantine(facts: DataFrame, products: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Facts failing validation with the first rule each fails.

    Products is a fixed dimension and is broadcast; prescribers (unique by
    rel_id) grow with the data, so that lookup is a left join Spark plans by
    size and can split at a prescriber with very many facts.
    """
    known_products = dimension(products.select(F.col("product").alias("_p")).distinct())
    known_prescribers = prescribers.select(F.col("rel_id").alias("_r"))
    flagged = (
        facts.join(known_products, facts["product"] == F.col("_p"), "left")
        .join(known_prescribers, facts["rel_id"] == F.col("_r"), "left")
        .withColumn(
            "reason",
            F.when(F.col("_p").isNull(), "unknown_product")
            .when(F.col("_r").isNull(), "unknown_prescriber")
            .when(F.col("age") < 0, "future_week")
            .when(F.dayofweek("week_ending") != 6, "not_friday")
            .when(F.col("trx").isNull(), "null_trx"),
        )
    )
    return flagged.where(F.col("reason").isNotNull()).select(
        "record_id", "rel_id", "product", "week_ending", "trx", "reason"
    )


def restatement_impact(rx_weekly: DataFrame) -> DataFrame:
    """Per week of facts: restated records, their TRx change, latest restatement and lag.

    One shuffle on record_id and one sort by load time serve every window:
    the first row of a record is its first version, and whole-record frames
    give the final version's values and the number of distinct load times.
    """
    by_record = Window.partitionBy("record_id")
    oldest_first = by_record.orderBy("loaded_at")
    whole = oldest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    versions = rx_weekly.select(
        "trx",
        F.row_number().over(oldest_first).alias("_n"),
        F.last("trx").over(whole).alias("_final_trx"),
        F.last("week_ending").over(whole).alias("week_ending"),
        F.last("loaded_at").over(whole).alias("final_loaded_at"),
        F.size(F.collect_set("loaded_at").over(by_record)).alias("_versions"),
    )
    restated = versions.where((F.col("_n") == 1) & (F.col("_versions") > 1)).select(
        "week_ending",
        (F.coalesce("_final_trx", F.lit(0.0)) - F.coalesce("trx", F.lit(0.0))).alias("_change"),
        "final_loaded_at",
        F.datediff(utc_date("final_loaded_at"), F.col("week_ending")).alias("_lag"),
    )
    return restated.groupBy("week_ending").agg(
        F.count(F.lit(1)).alias("restated"),
        F.sum("_change").alias("trx_change"),
        F.max("final_loaded_at").alias("latest_restated_at"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )
