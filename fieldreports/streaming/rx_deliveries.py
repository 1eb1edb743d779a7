"""Keep the resolved fact table current from a stream of vendor deliveries.

Each micro-batch is merged into the table by record_id.  A row keeps the load times of all versions of its
record, so replayed deliveries change nothing, a late arrival of an older version is counted but never replaces a
newer one, and no row is dropped for lateness.  All that is known of earlier deliveries lies in the table; the stream
itself holds no state in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from fieldreports.operators.weeks import age_of
from fieldreports.sources.schemas import RX_WEEKLY
from fieldreports.streaming.merged import merge_batch, read_merged
from fieldreports.streaming.sources import read_stream, stream_locations

_CARRIED = ("rel_id", "outlet_id", "product", "week_ending", "trx", "nrx")
FACT_SCHEMA = StructType([*[f for f in RX_WEEKLY.fields if f.name in ("record_id", "loaded_at", *_CARRIED)],
                          StructField("load_times", ArrayType(TimestampType()))])


def newest(facts: DataFrame) -> DataFrame:
    """The newest version of each record, with the load times of all."""
    latest = facts.groupBy("record_id").agg(
        F.max_by(F.struct(*_CARRIED), "loaded_at").alias("_row"), F.max("loaded_at").alias("loaded_at"),
        F.array_distinct(F.flatten(F.collect_set("load_times"))).alias("load_times"))
    return latest.select("record_id", "_row.*", "loaded_at", "load_times")


def run_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               max_files_per_trigger: int | None = None) -> str:
    """Process every delivery available now, then stop; returns the table folder."""
    table, checkpoint = stream_locations(spark, data_dir, "rx_versions", out_dir)
    deliveries = read_stream(spark, data_dir, "rx_weekly", max_files_per_trigger).withColumn("load_times", F.array("loaded_at"))
    query = (
        deliveries.writeStream
        .foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, table, FACT_SCHEMA, "record_id", newest))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def read_resolved(spark: SparkSession, table: str, data_week: dt.date) -> DataFrame:
    """The resolved facts with their age in ``data_week``."""
    return read_merged(spark, table, FACT_SCHEMA).select(
        "record_id", *_CARRIED, "loaded_at", age_of("week_ending", data_week).alias("age"), F.size("load_times").alias("version_count"))
