"""Group events: tracing attendee records to the call they finally belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreports.session import checkpoint_root


def trace_calls(calls: DataFrame) -> DataFrame:
    """Follow ``parent_call_id`` of every record that has one to the end of its chain.

    Returns ``call_id``, ``event_id``, ``depth`` (steps to the event) and ``reason``: why a record belongs to no event,
    'missing call' or 'circle', else NULL.

    All records jump at once: each takes over how far the call it points to has come.  The steps taken double with
    every turn, so the number of joins grows with the logarithm of the longest chain.  Records in a circle
    never arrive.  They show by their number: a chain so long that the next turn would not finish it would
    leave more records than steps.
    """
    checkpoint_root(calls.sparkSession)
    first = F.col("parent_call_id").isNull()
    state = calls.select(
        "call_id", F.coalesce("parent_call_id", "call_id").alias("at"), F.when(first, 0).otherwise(1).cast("long").alias("depth"),
        first.alias("ended"), F.lit(None).cast("string").alias("reason")).checkpoint()
    steps, last = 1, False
    while True:
        ahead = state.select(F.col("call_id").alias("at"), F.col("at").alias("next"), F.col("depth").alias("more"),
                             F.col("ended").alias("arrived"), F.col("reason").alias("why"))
        moved = state.where("not ended").join(ahead, "at", "left").select(
            "call_id", "next", F.col("depth") + F.coalesce("more", F.lit(0)), F.coalesce("arrived", F.lit(True)),
            F.when(F.col("arrived").isNull(), "missing call").otherwise(F.col("why")))
        state = state.where("ended").union(moved).checkpoint()
        steps *= 2
        left = state.where("not ended").count()
        if last or not left:
            break
        last = left <= steps
    reason = F.when(F.col("ended"), F.col("reason")).otherwise("circle")
    found = state.join(calls.where(~first).select("call_id"), "call_id", "left_semi").withColumn("reason", reason)
    arrived = F.col("reason").isNull()
    return found.select("call_id", F.when(arrived, F.col("at")).alias("event_id"), F.when(arrived, F.col("depth")).cast("int").alias("depth"), "reason")


def group_events(calls: DataFrame, traced: DataFrame) -> DataFrame:
    """One row per call that others lead to, with its attendees at any depth."""
    attendees = traced.where(F.col("event_id").isNotNull()).join(calls.select("call_id", "call_status", "account_id"), "call_id")
    counted = attendees.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("attendees"), F.count_if(F.col("call_status") == "Submitted").alias("recorded"),
        F.count_distinct("account_id").alias("accounts"), F.max("depth").alias("depth"))
    events = calls.select("call_id", "call_activity_type", "call_date_time", "territory")
    return events.join(counted, events["call_id"] == counted["event_id"]).select(*events.columns, "attendees", "recorded", "accounts", "depth")
