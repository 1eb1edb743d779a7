"""Mailing address of a prescriber: the call plan's when planned, else the vendor's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS_FIELDS = ("address1", "address2", "city", "state", "zip")


def resolve_address(prescribers: DataFrame, call_plan: DataFrame) -> DataFrame:
    """One row per prescriber; all five fields come from one source, never mixed."""
    plan = call_plan.select(
        F.col("rel_id").alias("_plan_rel"),
        F.struct(
            F.col("address").alias("address1"),
            F.lit(None).cast("string").alias("address2"),
            "city",
            "state",
            "zip",
        ).alias("_plan"),
    )
    joined = prescribers.join(plan, prescribers["rel_id"] == plan["_plan_rel"], "left")
    planned = F.col("_plan_rel").isNotNull()
    vendor = F.struct(*[F.col(c) for c in ADDRESS_FIELDS])
    chosen = F.when(planned, F.col("_plan")).otherwise(vendor)
    return joined.select(
        "rel_id",
        chosen.alias("_addr"),
        F.when(planned, F.lit("call_plan")).otherwise(F.lit("vendor")).alias("address_source"),
    ).select("rel_id", *[F.col(f"_addr.{c}").alias(c) for c in ADDRESS_FIELDS], "address_source")
