"""Keeping figures of opted-out prescribers from being worked out from area totals.

The sheets mask an opted-out writer, but its area's total minus the visible rows is the sum over the masked
ones.  If there is just one, that is its figure, so the total has to be withheld.  Then the figure still
follows from the total one level up minus the other areas, unless another area with masked writers is withheld
there as well (complementary suppression), and so on up the tree.

In an area tree the published totals give away exactly this: for each published area, the sum over
those masked writers that lie in no published area below it.  So no figure follows if that group never has one
member.  Totals are withheld level by level until this holds.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ("territory", "district", "region", "national")


def withheld_areas(detail: DataFrame) -> DataFrame:
    """Every area with its masked writers, whether its total gives one away, and whether to withhold it.

    ``detail`` has the areas, ``focal_trx`` and ``pdrp_indicator`` of each prescriber.  Returns ``level``, ``area``,
    ``masked_writers``, ``exposed`` and ``withheld``.  Among the areas that could be withheld for another's
    sake, one that is withheld further down already comes first, then the smallest.
    """
    masked = (F.col("pdrp_indicator") == "Y") & (F.col("focal_trx") > 0)
    leaves = detail.groupBy("territory", "district", "region").agg(
        F.count_if(masked).alias("masked"), F.sum("focal_trx").alias("trx")).withColumn("national", F.lit("national"))
    # One row per territory from here on, so every window is small.
    paths = [[*reversed(LEVELS[k:])] for k in range(len(LEVELS))]
    hidden = [f"no_{level}" for level in LEVELS]
    leaves = leaves.withColumn(hidden[0], F.col("masked") == 1)
    for k in range(1, len(LEVELS)):
        inside = Window.partitionBy(*paths[k])
        open_ = reduce(and_, [F.col(h) for h in hidden[:k]])  # nothing below this level is published for it
        given_away = F.sum(F.when(open_, F.col("masked")).otherwise(0)).over(inside)
        helps = ~open_ & (F.col("masked") > 0)
        order = inside.orderBy(F.desc(helps), F.desc(hidden[0]), "trx", *LEVELS[:k])
        leaves = leaves.withColumns({
            "_alone": given_away == 1, hidden[k]: (given_away == 1) & (F.sum("masked").over(inside) == 1),
            "_helper": helps & (F.row_number().over(order) == 1)})
        chosen = F.col("_alone") & F.col("_helper")
        leaves = leaves.withColumns({
            hidden[j]: F.col(hidden[j]) | F.max(chosen).over(Window.partitionBy(*paths[j])) for j in range(k)}).drop("_alone", "_helper")
    areas = leaves.select("masked", F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(level).alias("area"), F.col(h).alias("withheld")) for level, h in zip(LEVELS, hidden)])))
    return areas.groupBy("level", "area").agg(
        F.sum("masked").alias("masked_writers"), (F.sum("masked") == 1).alias("exposed"), F.max("withheld").alias("withheld"))


def protected_summary(summary: DataFrame, areas: DataFrame) -> DataFrame:
    """An area summary without the totals that have to be withheld."""
    joined = summary.join(areas, ["level", "area"])
    return joined.select(
        "level", "area", "writers", "masked_writers", "exposed", "withheld",
        *[F.when(~F.col("withheld"), F.col(c)).alias(c) for c in ("focal_trx", "market_trx", "share")])
