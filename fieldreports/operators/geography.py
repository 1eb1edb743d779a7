"""Sales geography: ZIP alignment, the area tree and fan-out of rows to areas.

The alignment is a ZIP-level dimension whose size is bounded by the number of
postal codes (a few tens of thousands), not by the facts, so it and the area
lists derived from it are broadcast.  Prescribers and facts grow with the data
and are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreports.functions.text import zip5
from fieldreports.operators.joins import dimension

LEVELS = ("region", "district", "territory")
GEO_COLUMNS = ("region", "reg_number", "district", "dist_number", "territory", "terr_number")


def align_by_zip(prescribers: DataFrame, zip_alignment: DataFrame, unassigned: str = "*Unassigned",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Region, district and territory of every prescriber from its ZIP; misses are unassigned."""
    alignment = dimension(
        zip_alignment.select(F.col("zip").alias("_zip"), *GEO_COLUMNS)
    )
    keyed = prescribers.select("rel_id", zip5("zip").alias("zip5"), *keep)
    joined = keyed.join(alignment, keyed["zip5"] == alignment["_zip"], "left")
    matched = F.col("_zip").isNotNull()
    return joined.select(
        "rel_id",
        "zip5",
        F.when(matched, F.col("region")).otherwise(F.lit(unassigned)).alias("region"),
        F.when(matched, F.col("reg_number")).alias("reg_number"),
        F.when(matched, F.col("district")).otherwise(F.lit(unassigned)).alias("district"),
        F.when(matched, F.col("dist_number")).alias("dist_number"),
        F.when(matched, F.col("territory")).otherwise(F.lit(unassigned)).alias("territory"),
        F.when(matched, F.col("terr_number")).alias("terr_number"),
        *keep,
    )


def distinct_areas(zip_alignment: DataFrame) -> DataFrame:
    """Every (level, name, number, parent) found in the alignment, unassigned rows included."""
    regions = zip_alignment.select(
        F.lit("region").alias("level"),
        F.col("region").alias("name"),
        F.col("reg_number").alias("number"),
        F.lit(None).cast("string").alias("parent"),
    )
    districts = zip_alignment.select(
        F.lit("district").alias("level"),
        F.col("district").alias("name"),
        F.col("dist_number").alias("number"),
        F.col("region").alias("parent"),
    )
    territories = zip_alignment.select(
        F.lit("territory").alias("level"),
        F.col("territory").alias("name"),
        F.col("terr_number").alias("number"),
        F.col("district").alias("parent"),
    )
    return regions.unionByName(districts).unionByName(territories).distinct()


def ranked_areas(areas: DataFrame, unassigned: str = "*Unassigned") -> DataFrame:
    """Areas of the ranked report: no unassigned region or district, nor territories under one."""
    keep = (
        (F.col("level").isin("region", "district") & (F.col("name") != F.lit(unassigned)))
        | ((F.col("level") == "territory") & (F.col("parent") != F.lit(unassigned)))
    )
    return areas.where(keep)


def call_plan_areas(areas: DataFrame) -> DataFrame:
    """Areas of the call-plan report: districts and territories with a non-empty name."""
    return areas.where(
        F.col("level").isin("district", "territory") & F.col("name").isNotNull() & (F.length("name") > 0)
    )


def assigned_areas(zip_alignment: DataFrame, unassigned: str = "*Unassigned") -> DataFrame:
    """Areas each report produces output for, tagged 'ranked' or 'call_plan'."""
    areas = distinct_areas(zip_alignment)
    ranked = ranked_areas(areas, unassigned).select(F.lit("ranked").alias("report"), "level", "name", "number")
    plan = call_plan_areas(areas).select(F.lit("call_plan").alias("report"), "level", "name", "number")
    return ranked.unionByName(plan).distinct()


def area_ordinals(zip_alignment: DataFrame, unassigned: str = "*Unassigned") -> DataFrame:
    """Zero-based position of each ranked area among its siblings by name (ties share it)."""
    areas = ranked_areas(distinct_areas(zip_alignment), unassigned).select("level", "name", "parent").distinct()
    siblings = Window.partitionBy("level", "parent").orderBy("name")
    return areas.select(
        "level", "name", "parent", (F.dense_rank().over(siblings) - 1).cast("int").alias("ordinal")
    )


def sample_areas(zip_alignment: DataFrame, unassigned: str = "*Unassigned") -> DataFrame:
    """(level, area) of a test sample: the first region, its first district and that district's territories."""
    ordinals = area_ordinals(zip_alignment, unassigned)

    def first(level: str) -> DataFrame:
        return ordinals.where((F.col("level") == level) & (F.col("ordinal") == 0))

    region = first("region").select("level", "name")
    district = first("district").join(dimension(region.select(F.col("name").alias("parent"))), "parent", "left_semi").select("level", "name")
    territories = ordinals.where(F.col("level") == "territory").join(
        dimension(district.select(F.col("name").alias("parent"))), "parent", "left_semi").select("level", "name")
    return region.union(district).union(territories).select("level", F.col("name").alias("area"))


def report_area_names(zip_alignment: DataFrame, unassigned: str = "*Unassigned") -> DataFrame:
    """Distinct (level, area) names that get a ranked report."""
    return (
        ranked_areas(distinct_areas(zip_alignment), unassigned)
        .select("level", F.col("name").alias("area"))
        .distinct()
    )


def area_struct_array(levels: tuple[str, ...] = LEVELS) -> Column:
    """An array of (level, area) structs, one per level, for ``inline``."""
    return F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("area")) for lv in levels])


def fan_out(df: DataFrame, areas: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Place each row in every enclosing area of ``levels`` that is one of ``areas``.

    ``areas`` holds (level, area) names; it is bounded by the alignment and
    broadcast as a left-semi filter.  The explode is a narrow, per-row step.
    """
    exploded = df.select("*", F.inline(area_struct_array(levels)))
    return exploded.join(dimension(areas.select("level", "area").distinct()), ["level", "area"], "left_semi")
