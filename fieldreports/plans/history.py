"""The area scorecard of every data week of the past year, from one pass over the facts.

A fact counts in the 52 data weeks whose year covers it.  Instead of adding up a year for each data week, every
prescriber-week is turned into two events: its figures enter at the first data week that covers them
and leave after the last.  Running sums over these events give each prescriber's yearly figure and the weeks at
which it becomes or stops being a writer; summed by area, they give the scorecards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreports.operators import geography as geo
from fieldreports.plans.context import RunContext
from fieldreports.plans.summary import SUMMARY_LEVELS

_EXACT = "decimal(18,3)"


def _events(weeks: int, span: int) -> Column:
    """Entry and exit of a prescriber-week, by age of the data week; time runs towards greater ages here."""
    enters = F.greatest(F.col("age") - (span - 1), F.lit(0))
    figures = ("focal", "market")
    return F.filter(F.array(
        F.struct(enters.alias("at"), *figures),
        F.struct((F.col("age") + 1).alias("at"), *[(-F.col(c)).alias(c) for c in figures])), lambda e: e["at"] < weeks)


def scorecard_history(ctx: RunContext, weeks: int = 52) -> DataFrame:
    """Writers, TRx and share of every area for each of the last ``weeks`` data weeks, with current facts and areas."""
    t, span = ctx.tables, ctx.spec.report_weeks
    aligned = geo.align_by_zip(t.prescribers, t.zip_alignment, ctx.spec.unassigned).select("rel_id", *SUMMARY_LEVELS)
    covered = ctx.weeks.where(F.col("age").between(0, weeks + span - 2)).select(
        "rel_id", "age", F.col("focal_trx").cast(_EXACT).alias("focal"), F.col("market_trx").cast(_EXACT).alias("market"))
    changes = covered.select("rel_id", F.inline(_events(weeks, span))).groupBy("rel_id", "at").agg(
        F.sum("focal").cast(_EXACT).alias("focal"), F.sum("market").cast(_EXACT).alias("market"))
    # At most one row for each data week of a prescriber.
    in_time = Window.partitionBy("rel_id").orderBy("at")
    writes = (F.sum("focal").over(in_time) > 0).cast("int")
    changes = changes.withColumn("writes", writes)
    changes = changes.withColumn("writers", F.col("writes") - F.coalesce(F.lag("writes").over(in_time), F.lit(0)))
    places = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("area")) for lv in SUMMARY_LEVELS],
                     F.struct(F.lit("national").alias("level"), F.lit("national").alias("area")))
    by_area = changes.join(aligned, "rel_id").select("at", "focal", "market", "writers", F.inline(places)).groupBy(
        "level", "area", "at").agg(*[F.sum(c).alias(c) for c in ("focal", "market", "writers")])
    # From here on the size is bounded by the areas and the weeks.
    national = ctx.spark.range(1).select(F.lit("national").alias("level"), F.lit("national").alias("area"))
    grid = by_area.select("level", "area").union(national).distinct().select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("at"))
    so_far = Window.partitionBy("level", "area").orderBy("at")
    totals = grid.join(by_area, ["level", "area", "at"], "left").select(
        "level", "area", "at", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("focal", "market", "writers")])
    focal, market = F.col("focal").cast("double"), F.col("market").cast("double")
    return totals.select(
        "level", "area", F.date_sub(F.lit(ctx.data_week), F.col("at") * 7).alias("data_week"), F.col("writers").cast("long").alias("writers"),
        focal.alias("focal_trx"), market.alias("market_trx"), F.try_divide(focal, market).alias("share"))
