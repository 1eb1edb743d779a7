"""Data-quality and compliance lists that run beside the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreports.functions.text import zip5
from fieldreports.operators import calls as calls_ops
from fieldreports.operators.joins import dimension
from fieldreports.operators.metrics import exact_sum
from fieldreports.plans.context import RunContext


def unplanned_writers(ctx: RunContext, detail: DataFrame) -> DataFrame:
    """Visible writers no call-plan row targets, with their territory figures and calls."""
    writers = detail.where((F.col("focal_trx") > 0) & F.col("pdrp_indicator").isNull())
    unplanned = writers.join(ctx.tables.call_plan.select("rel_id"), "rel_id", "left_anti")
    counts = calls_ops.call_counts(ctx.tables.call_log, ctx.data_week, ctx.spec)
    return calls_ops.attach_calls(unplanned, counts).select(
        "rel_id", "territory", "terr_rank", "focal_trx", "market_trx", "calls"
    )


def pdrp_conflicts(ctx: RunContext) -> DataFrame:
    """Prescribers whose data-sharing flag differs between the call plan and the vendor master."""
    master = ctx.tables.prescribers.select("rel_id", F.col("pdrp_indicator").alias("master_flag"))
    plan = ctx.tables.call_plan.select("rel_id", F.col("pdrp_indicator").alias("plan_flag"))
    both = master.join(plan, "rel_id", "inner").where(~F.col("master_flag").eqNullSafe(F.col("plan_flag")))
    m_y = F.coalesce(F.col("master_flag") == "Y", F.lit(False))
    p_y = F.coalesce(F.col("plan_flag") == "Y", F.lit(False))
    return both.select(
        "rel_id", "master_flag", "plan_flag",
        F.when(m_y & ~p_y, "master").when(p_y & ~m_y, "plan").otherwise("neither").alias("restricted_in"),
    )


def unmatched_calls(ctx: RunContext) -> DataFrame:
    return calls_ops.unmatched_calls(ctx.tables.call_log, ctx.tables.prescribers)


def unaligned_writers(ctx: RunContext) -> DataFrame:
    """Report-year market writers whose ZIP places them in no territory, with the reason."""
    spec = ctx.spec
    year = ctx.weeks.where(F.col("age").between(0, spec.report_weeks - 1))
    writers = year.groupBy("rel_id").agg(exact_sum("market_trx").alias("market_trx")).where(F.col("market_trx") > 0)
    alignment = dimension(ctx.tables.zip_alignment.select(F.col("zip").alias("_zip"), F.col("territory").alias("_t")))
    people = ctx.tables.prescribers.select("rel_id", "zip", zip5("zip").alias("zip5"))
    placed = people.join(alignment, people["zip5"] == alignment["_zip"], "left")
    reason = (
        F.when(F.col("zip").isNull(), "no_zip")
        .when(F.length("zip") < 5, "short_zip")
        .when(F.col("_zip").isNull(), "unknown_zip")
        .when(F.col("_t") == F.lit(spec.unassigned), "unassigned_zip")
    )
    flagged = placed.select("rel_id", "zip", "zip5", reason.alias("reason")).where(F.col("reason").isNotNull())
    return flagged.join(writers, "rel_id", "inner").select("rel_id", "zip", "zip5", "reason", "market_trx")
