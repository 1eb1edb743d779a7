"""Keep the call log current from the CRM's stream of changes.

The stored table begins as a copy of the exported call log.  Changes are merged into it by call_id, and the
latest by change time wins.  Deleted calls keep their row, marked as deleted: an older change that arrives
later then finds out that it is too late, while a later one brings the call back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from fieldreports.sources.schemas import CALL_CHANGES
from fieldreports.sources.tables import scan_table
from fieldreports.streaming.merged import has_rows, merge_batch, read_merged
from fieldreports.streaming.sources import read_stream, stream_locations

VALUES = ("account_id", "call_status", "call_activity_type", "call_date_time", "territory", "rep_id")
TABLE_SCHEMA = StructType([*CALL_CHANGES.fields, StructField("change_ids", ArrayType(LongType()))])


def current_version(calls: DataFrame) -> DataFrame:
    """One row per call: its latest version, and the ids of all its changes.

    The exported version has no change time and gives way to any change.
    """
    carried = [c for c in CALL_CHANGES.names if c != "call_id"]
    merged = calls.groupBy("call_id").agg(
        F.max_by(F.struct(*carried), F.struct("changed_at", "change_id")).alias("_latest"),
        F.array_distinct(F.flatten(F.collect_set("change_ids"))).alias("change_ids"))
    return merged.select("call_id", "_latest.*", "change_ids")


def exported_calls(call_log: DataFrame) -> DataFrame:
    """Calls of the exported log in the columns of the stored table."""
    own = {"deleted": F.lit(False), "change_ids": F.array().cast("array<bigint>")}
    given = ("call_id", *VALUES)
    return call_log.select(*[
        F.col(f.name) if f.name in given else own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA])


def run_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Merge every change available now, then stop; returns the folder of the stored call log."""
    table, checkpoint = stream_locations(spark, data_dir, "call_changes", out_dir)
    if not has_rows(spark, table):
        merge_batch(exported_calls(scan_table(spark, data_dir, "call_log")), -1, table, TABLE_SCHEMA, "call_id", current_version)
    changes = read_stream(spark, data_dir, "call_changes", max_files_per_trigger).withColumn("change_ids", F.array("change_id"))
    query = (
        changes.writeStream
        .foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, table, TABLE_SCHEMA, "call_id", current_version))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def read_calls(spark: SparkSession, table: str) -> DataFrame:
    """Calls that are not deleted, with the time of their latest change and the number of all."""
    return read_merged(spark, table, TABLE_SCHEMA).where(~F.col("deleted")).select(
        "call_id", *VALUES, "changed_at", F.size("change_ids").cast("long").alias("changes"))
