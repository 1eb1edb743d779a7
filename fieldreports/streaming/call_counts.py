"""Keep call counts current from a stream of call records.

A call_id seen again replaces its earlier version, so a call can move to another account or day, or in or
out of the count (a planned call later submitted, say).  Spark's state store holds the versions of each
call with the time of the micro-batch that brought them.  Every batch writes what it changed in the count
of each account and day: plus one where a call now counts, minus one where it did before.  It never
reads earlier calls, and a replayed batch rewrites its own changes.

Readers add up the days of the window they want, so the window can move without new calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from fieldreports.spec import ReportSpec
from fieldreports.streaming.sources import is_directory, read_stream, stream_locations

CHANGE_SCHEMA = StructType([
    StructField("account_id", StringType()), StructField("day", DateType()), StructField("change", LongType()),
    StructField("batch_id", LongType()),
])


def call_versions(records: DataFrame, spec: ReportSpec) -> DataFrame:
    """Streaming aggregation: all versions of each call, each with whether and where it counts.

    ``seen`` is the time of the micro-batch, which a replay repeats.  State grows with the batches that
    bring a call, usually one or two.
    """
    counts = F.coalesce((F.col("call_status") == spec.call_status) & F.col("call_date_time").isNotNull(), F.lit(False))
    version = F.struct(F.current_timestamp().alias("seen"), "account_id", F.to_date("call_date_time").alias("day"), counts.alias("counts"))
    return records.select("call_id", version.alias("version")).groupBy("call_id").agg(F.collect_set("version").alias("versions"))


def count_changes(calls: DataFrame) -> DataFrame:
    """What a batch's calls change in the count of each account and day.

    Of several versions in one batch the greatest counts, so their order does not matter.
    """
    versions = F.array_sort("versions")
    now = F.element_at(versions, -1)
    both = calls.select(now.alias("now"), F.try_element_at(F.filter(versions, lambda v: v["seen"] < now["seen"]), F.lit(-1)).alias("before"))
    steps = both.select(F.explode(F.array(
        F.struct("now.account_id", "now.day", "now.counts", F.lit(1).alias("change")),
        F.struct("before.account_id", "before.day", "before.counts", F.lit(-1).alias("change")))).alias("s")).select("s.*")
    return steps.where("counts").groupBy("account_id", "day").agg(F.sum("change").alias("change")).where("change <> 0")


def write_changes(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        count_changes(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def run_stream(spark: SparkSession, data_dir: str, spec: ReportSpec, out_dir: str | None = None,
               max_files_per_trigger: int | None = None) -> str:
    """Process every call record available now, then stop; returns the folder of the daily counts."""
    table, checkpoint = stream_locations(spark, data_dir, "call_log", out_dir)
    records = read_stream(spark, data_dir, "call_log", max_files_per_trigger)
    query = (
        call_versions(records, spec).writeStream.outputMode("update")
        .foreachBatch(write_changes(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def read_counts(spark: SparkSession, table: str, data_week: dt.date, spec: ReportSpec) -> DataFrame:
    """Calls of each account in the window ending on ``data_week``; accounts without any are left out."""
    if is_directory(spark, table):
        changes = spark.read.schema(CHANGE_SCHEMA).option("basePath", table).parquet(table)
    else:
        changes = spark.createDataFrame([], CHANGE_SCHEMA)
    first = data_week - dt.timedelta(days=spec.call_window_days - 1)
    window = changes.where(F.col("day").between(F.lit(first), F.lit(data_week)))
    return window.groupBy("account_id").agg(F.sum("change").alias("calls")).where("calls > 0")
