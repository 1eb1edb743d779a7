"""Tables that a stream keeps current: each micro-batch is merged by key into the rows already there.

Keys are dealt over a fixed number of buckets, which are the table's partitions, and a batch rewrites only
the buckets it touches.  The new content of these buckets is staged first and then put in place.  A batch that
is replayed after a stop finds either the old table or its own complete staging, so nothing is lost
or applied twice, whatever the moment of the stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from fieldreports.session import create_marker, file_exists
from fieldreports.sources.sinks import TASK_ROWS, read_table, write_table

BUCKET = "bucket"


def has_rows(spark: SparkSession, table: str) -> bool:
    """Whether a first batch was merged into ``table`` completely."""
    return file_exists(spark, f"{table}/_merged")


def read_merged(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Current rows of a merged table, ``bucket`` included; none if it was never written."""
    full = StructType([*schema.fields, StructField(BUCKET, IntegerType())])
    return read_table(spark, table, full) if has_rows(spark, table) else spark.createDataFrame([], full)


def merge_batch(batch: DataFrame, batch_id: int, table: str, schema: StructType, key: str,
                combine: Callable[[DataFrame], DataFrame], buckets: int = 64) -> None:
    """Merge ``batch`` into ``table``.

    ``combine`` reduces the old and new rows of ``schema`` to one row per key, whatever their order.
    """
    spark = batch.sparkSession
    staging = f"{table}_staging"
    staged = StructType([*schema.fields, StructField("batch_id", LongType()), StructField(BUCKET, IntegerType())])

    def is_staged() -> bool:
        if not file_exists(spark, f"{staging}/_SUCCESS"):
            return False
        row = read_table(spark, staging, staged).select("batch_id").first()
        return row is not None and row.batch_id == batch_id

    if not is_staged():
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        fresh = batch.select(*schema.names)
        touched = dict(fresh.groupBy(bucket).count().collect())
        if not touched:
            return
        old = read_merged(spark, table, schema).where(F.col(BUCKET).isin(*touched)).select(*schema.names)
        rows = old.count() + sum(touched.values())
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
        merged = combine(old.unionByName(fresh).repartition(tasks, key)).select(
            *schema.names, F.lit(batch_id).cast("long").alias("batch_id"), bucket.alias(BUCKET))
        write_table(merged, staging, (BUCKET,), (key,), tasks=tasks, pieces=-(-rows // (len(touched) * TASK_ROWS)))
    (read_table(spark, staging, staged).drop("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(table))  # files of one bucket each, so the rows need no new order
    create_marker(spark, f"{table}/_merged")
