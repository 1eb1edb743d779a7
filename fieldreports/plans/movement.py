"""Week-over-week views for the field: rank movement, lapsed writers, response to calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreports.functions.text import date_label
from fieldreports.operators import calls as calls_ops
from fieldreports.operators import geography as geo
from fieldreports.operators import metrics
from fieldreports.operators.privacy import privacy_class
from fieldreports.plans.context import RunContext
from fieldreports.plans.ranked import new_writer_geography


def _territory_ranks(ctx: RunContext, aligned: DataFrame, out: str) -> DataFrame:
    totals = metrics.prescriber_metrics(ctx.weeks, [], ctx.spec).select("rel_id", "focal_trx")
    base = aligned.join(totals, "rel_id", "inner")
    return metrics.geo_ranks(base.select("rel_id", "focal_trx", "territory"), ("territory",)).select(
        "rel_id", F.col("terr_rank").alias(out)
    )


def rank_movement(ctx: RunContext) -> DataFrame:
    """Territory rank this data week against the week before, per writer ranked in either week.

    Ranks count all writers, but only those without a privacy flag are listed.
    Both weeks read the same prescriber-week sums; the prior week is the 52 weeks
    ending one week earlier.  rank_change is positive when a writer moved up.
    """
    prior = RunContext(ctx.spark, ctx.data_dir, ctx.spec, data_week=ctx.data_week - dt.timedelta(days=7))
    prior.weeks = ctx.weeks.withColumn("age", F.col("age") - 1)
    t = ctx.tables
    aligned = geo.align_by_zip(t.prescribers, t.zip_alignment, ctx.spec.unassigned).select("rel_id", "territory")
    now = _territory_ranks(ctx, aligned, "terr_rank")
    before = _territory_ranks(prior, aligned, "prior_terr_rank")
    visible = t.prescribers.where(privacy_class() == "visible").select("rel_id")
    moved = now.join(before, "rel_id", "full").join(aligned, "rel_id", "inner").join(visible, "rel_id", "left_semi")
    return moved.select(
        "rel_id", "territory", "terr_rank", "prior_terr_rank",
        (F.col("prior_terr_rank") - F.col("terr_rank")).alias("rank_change"),
    )


def lapsed_writers(ctx: RunContext) -> DataFrame:
    """Visible prescribers who wrote the focal brand in the prior 13 weeks but not in the last 13.

    Recent is ages 0..12, prior is ages 13..25; a writer is lapsed when the
    prior sum is above 0 and the recent sum is 0 or below.  Restricted and
    unknown-flag prescribers are left out so no opted-out figure is listed.
    """
    spec = ctx.spec
    r = spec.recent_weeks
    focal = ctx.weeks.where(F.col("focal_facts") > 0)
    recent = F.col("age").between(0, r - 1)
    prior = F.col("age").between(r, 2 * r - 1)
    per = focal.groupBy("rel_id").agg(
        F.coalesce(metrics.exact_sum(F.when(recent, F.col("focal_trx"))), F.lit(0.0)).alias("recent_trx"),
        F.coalesce(metrics.exact_sum(F.when(prior, F.col("focal_trx"))), F.lit(0.0)).alias("prior_trx"),
        F.max(F.when(prior & (F.col("focal_trx") > 0), F.col("week_ending"))).alias("_last"),
    ).where((F.col("prior_trx") > 0) & (F.col("recent_trx") <= 0))
    t = ctx.tables
    visible = t.prescribers.where(privacy_class() == "visible").select("rel_id")
    aligned = geo.align_by_zip(t.prescribers, t.zip_alignment, spec.unassigned).select("rel_id", "territory")
    planned = t.call_plan.select("rel_id", F.lit(True).alias("_planned"))
    listed = per.join(visible, "rel_id", "left_semi").join(aligned, "rel_id", "inner").join(planned, "rel_id", "left")
    return listed.select(
        "rel_id", "territory", "prior_trx", "recent_trx", date_label("_last").alias("last_active_week"),
        F.coalesce("_planned", F.lit(False)).alias("planned"),
    )


def call_response(ctx: RunContext) -> DataFrame:
    """Per plan territory, planned prescribers split by whether they were called in 13 weeks,
    with their summed focal TRx of the last 13 and prior 39 weeks and the trend of those sums."""
    spec = ctx.spec
    counts = calls_ops.call_counts(ctx.tables.call_log, ctx.data_week, spec)
    recent = F.col("age").between(0, spec.recent_weeks - 1)
    prior = F.col("age").between(spec.recent_weeks, spec.report_weeks - 1)
    per = ctx.weeks.groupBy("rel_id").agg(
        F.sum(F.when(recent, F.col("focal_trx"))).alias("_recent"),
        F.sum(F.when(prior, F.col("focal_trx"))).alias("_prior"),
    )
    plan = calls_ops.attach_calls(ctx.tables.call_plan.select("rel_id", "terr"), counts).join(per, "rel_id", "left")
    grouped = plan.groupBy("terr", F.col("calls").isNotNull().alias("called")).agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.coalesce(F.sum("_recent"), F.lit(0.0)).alias("recent_trx"),
        F.coalesce(F.sum("_prior"), F.lit(0.0)).alias("prior_trx"),
    )
    return grouped.select(
        "terr", "called", "prescribers", "recent_trx", "prior_trx",
        metrics.trend_label(F.col("recent_trx"), F.col("prior_trx"), spec).alias("trend"),
    )


def writer_sources(ctx: RunContext) -> DataFrame:
    """This week's new writers with how the field reached them before the first script.

    source is 'called' when the prescriber has a counted call in the 13-week
    window, 'planned' when it is in the call plan but was not called, and
    'unreached' otherwise.
    """
    counts = calls_ops.call_counts(ctx.tables.call_log, ctx.data_week, ctx.spec)
    planned = ctx.tables.call_plan.select("rel_id", F.lit(True).alias("_planned")).dropDuplicates(["rel_id"])
    rows = calls_ops.attach_calls(new_writer_geography(ctx), counts).join(planned, "rel_id", "left")
    is_planned = F.coalesce("_planned", F.lit(False))
    return rows.select(
        "rel_id", "territory", "focal_trx_this_week", is_planned.alias("planned"), "calls",
        F.when(F.col("calls").isNotNull(), "called").when(is_planned, "planned").otherwise("unreached").alias("source"),
    )
