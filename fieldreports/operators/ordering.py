"""Ranks, row numbers and running sums within groups, without one task per group.

A plain ``Window.partitionBy(area)`` sends every row of an area to one task;
a region or the national call-plan list can hold a third of all rows.  These
operators instead range-partition the rows on (group, order), so a large
group spans many tasks, and then correct each task's local numbers with an
offset:

1. ``repartitionByRange`` on the group and order keys.
2. The partitioned rows are checkpointed to the shared checkpoint folder with
   their partition id as a segment number; both later steps read the same
   materialised segments.
3. Local numbers come from a window over (segment, group): each window group
   is bounded by one range partition.
4. Per (segment, group) sizes or sums form a table of at most
   ``partitions + groups`` rows; a running total over segments gives each
   segment's offset, and that small table is broadcast back.

Every order ends with an id, so no block of equal keys can grow large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreports.session import checkpoint_root

_SEG = "_segment"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _segmented(df: DataFrame, groups: list[str], order: list[Column], partitions: int | None) -> DataFrame:
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(_partitions(df, partitions), *keys).withColumn(
        _SEG, F.spark_partition_id()
    )
    checkpoint_root(df.sparkSession)
    return ranged.checkpoint(eager=True)


def _with_offsets(
    segmented: DataFrame, local: DataFrame, groups: list[str], size: Column, out: str, value: Column,
    total_out: str | None = None,
) -> DataFrame:
    """Add to ``value`` the total ``size`` of the same group in earlier segments."""
    sizes = segmented.groupBy(_SEG, *groups).agg(size.alias("_size"))
    earlier = Window.partitionBy(*groups).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_size").over(Window.partitionBy(*groups)).alias(total_out)] if total_out else []
    offsets = sizes.select(
        F.col(_SEG).alias("_o_seg"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        *extra,
    )
    conds = [local[_SEG] == offsets["_o_seg"]] + [local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in groups]
    joined = local.join(F.broadcast(offsets), reduce(lambda a, b: a & b, conds), "inner")
    return joined.withColumn(out, value + F.col("_offset")).drop(
        "_offset", _SEG, "_o_seg", *[f"_o_{g}" for g in groups]
    )


def rank_within(
    df: DataFrame, groups: list[str], value: str, out: str, tiebreak: str, descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """SQL ``rank()`` within ``groups`` by ``value``: ties share a rank and leave a gap.

    Segments are cut in a total order (value, then ``tiebreak``), so a value shared by a huge number of rows
    spreads over many tasks.  Where such a tie crosses into a segment, its rank is taken from the segment in
    which it began; that needs only each segment's first and last value.
    """
    direction = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    seg = _segmented(df, groups, [direction, F.col(tiebreak).asc_nulls_first()], partitions)
    local = seg.withColumn("_local", F.rank().over(Window.partitionBy(_SEG, *groups).orderBy(direction)))
    ends = local.groupBy(_SEG, *groups).agg(
        F.count(F.lit(1)).alias("_size"), F.min_by(F.struct(value), "_local").alias("_first"),
        F.max_by(F.struct(value), "_local").alias("_last"), F.max("_local").alias("_last_rank"),
    )
    by_segment = Window.partitionBy(*groups).orderBy(_SEG)
    placed = ends.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(by_segment.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = placed.withColumn("_began", F.min(F.col("_offset") + F.col("_last_rank")).over(Window.partitionBy(*groups, "_last")))
    carried = F.when(F.lag("_last").over(by_segment) == F.col("_first"), F.lag("_began").over(by_segment))
    bounds = placed.select(F.col(_SEG).alias("_o_seg"), *[F.col(g).alias(f"_o_{g}") for g in groups], "_first", "_offset",
                           carried.alias("_carried"))
    conds = [local[_SEG] == bounds["_o_seg"]] + [local[g].eqNullSafe(bounds[f"_o_{g}"]) for g in groups]
    joined = local.join(F.broadcast(bounds), reduce(lambda a, b: a & b, conds), "inner")
    crossing = F.col("_carried").isNotNull() & (F.struct(value) == F.col("_first"))
    rank = F.when(crossing, F.col("_carried")).otherwise(F.col("_offset") + F.col("_local"))
    return joined.withColumn(out, rank.cast("int")).drop(
        "_local", "_first", "_offset", "_carried", _SEG, "_o_seg", *[f"_o_{g}" for g in groups])


def row_number_within(
    df: DataFrame, groups: list[str], order: list[Column], out: str, start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Consecutive numbers from ``start`` within ``groups``; ``order`` must be a total order."""
    seg = _segmented(df, groups, order, partitions)
    local = seg.withColumn(
        "_local", F.row_number().over(Window.partitionBy(_SEG, *groups).orderBy(*order))
    )
    numbered = _with_offsets(seg, local, groups, F.count(F.lit(1)), out, F.col("_local")).drop("_local")
    return numbered.withColumn(out, (F.col(out) + F.lit(start - 1)).cast("long"))


def sum_before(
    df: DataFrame, groups: list[str], order: list[Column], value: str, out: str,
    total_out: str | None = None, partitions: int | None = None,
) -> DataFrame:
    """Sum of ``value`` over the rows strictly ahead in ``order`` within ``groups`` (a total order).

    With ``total_out`` the group's total of ``value`` is added as well.
    """
    seg = _segmented(df, groups, order, partitions)
    ahead = Window.partitionBy(_SEG, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = seg.withColumn("_local", F.coalesce(F.sum(value).over(ahead), F.lit(0.0)))
    return _with_offsets(seg, local, groups, F.sum(value), out, F.col("_local"), total_out).drop("_local")
