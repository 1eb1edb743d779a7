"""The resolved fact table, kept current by merging only the weeks that new deliveries touch.

Beside the table lies a log with the number of delivered rows of each week and a digest of them.  A run
compares it with what the deliveries hold now: weeks that differ are resolved again, and so are weeks
that a restatement moved a record out of.  All others stay as they are.  The log forgets the
affected weeks before they are rewritten, so a run that stops midway is made up for by the next one.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from fieldreports.operators.facts import FACT_COLUMNS, resolve_deliveries
from fieldreports.operators.weeks import age_of
from fieldreports.plans.context import RunContext, materialize
from fieldreports.session import file_exists
from fieldreports.sources.sinks import TASK_ROWS, read_table, write_table

# Ages depend on the data week, so they are derived on reading.
TABLE_SCHEMA = StructType([
    StructField("record_id", LongType()),
    StructField("rel_id", StringType()),
    StructField("outlet_id", LongType()),
    StructField("product", StringType()),
    StructField("trx", DoubleType()),
    StructField("nrx", DoubleType()),
    StructField("loaded_at", TimestampType()),
    StructField("version_count", IntegerType()),
    StructField("week_ending", DateType()),
])
LOG_SCHEMA = StructType([
    StructField("source", StringType()), StructField("week_ending", DateType()), StructField("rows", LongType()),
    StructField("digest", StringType()),
])

Log = dict[dt.date, tuple[int, str]]


def delivered_weeks(rx_weekly: DataFrame) -> Log:
    """Rows and digest of each week's deliveries, whatever their order: one small row per week."""
    digest = F.sum(F.xxhash64(*FACT_COLUMNS).cast("decimal(20,0)")).cast("string")
    return {w: (n, d) for w, n, d in rx_weekly.groupBy("week_ending").agg(F.count(F.lit(1)), digest).collect()}


def _read_log(spark: SparkSession, path: str, source: str) -> Log:
    """The log of the table at ``path``; empty if it is missing or belongs to other deliveries."""
    if not file_exists(spark, f"{path}_log/_SUCCESS") or not file_exists(spark, path):
        return {}
    rows = read_table(spark, f"{path}_log", LOG_SCHEMA).where(F.col("source") == source).collect()
    return {r.week_ending: (r["rows"], r.digest) for r in rows}


def _write_log(spark: SparkSession, path: str, source: str, log: Log) -> None:
    columns = [[source] * len(log), list(log), [n for n, _ in log.values()], [d for _, d in log.values()]]
    rows = pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.date32(), pa.int64(), pa.string()))], names=LOG_SCHEMA.names)
    write_table(spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1), f"{path}_log")


def _affected(rx: DataFrame, table: DataFrame, changed: list[dt.date], data_week: dt.date) -> tuple[list[dt.date], DataFrame]:
    """Weeks to rewrite and their new rows.

    Only the records delivered in a changed week can have a new current version.  Other weeks that
    deliveries of these records name keep their remaining rows.
    """
    ids = materialize(rx.where(F.col("week_ending").isin(changed)).select("record_id").distinct())
    elsewhere = rx.where(~F.col("week_ending").isin(changed)).select("record_id", "week_ending").join(ids, "record_id", "left_semi")
    others = [r[0] for r in elsewhere.select("week_ending").distinct().collect()]
    weeks = [*changed, *others]
    fresh = resolve_deliveries(rx.where(F.col("week_ending").isin(weeks)).join(ids, "record_id", "left_semi"), data_week)
    kept = table.where(F.col("week_ending").isin(others)).join(ids, "record_id", "left_anti")
    return weeks, materialize(fresh.select(*TABLE_SCHEMA.names).unionByName(kept.select(*TABLE_SCHEMA.names)))


def merge_deliveries(ctx: RunContext, path: str) -> DataFrame:
    """Bring the resolved table at ``path`` up to date with the run's deliveries and read it back.

    Deliveries are only ever added.  If a week has fewer rows than before, or the table was made from other
    deliveries, all weeks are resolved anew.
    """
    spark, rx = ctx.spark, ctx.tables.rx_weekly
    now, before = delivered_weeks(rx), _read_log(spark, path, ctx.data_dir)
    changed = [w for w in now if now[w] != before.get(w)]
    rebuild = not before or any(w not in now or now[w][0] < n for w, (n, _) in before.items())
    if not rebuild and changed:
        weeks, rows = _affected(rx, read_table(spark, path, TABLE_SCHEMA), changed, ctx.data_week)
        # A week that lost its last row would keep its old files.
        rebuild = rows.select("week_ending").distinct().count() < len(weeks)
        if not rebuild:
            _write_log(spark, path, ctx.data_dir, {w: v for w, v in before.items() if w not in weeks})
            write_table(rows, path, ("week_ending",), ("record_id",), keep_others=True)
    if rebuild:
        if file_exists(spark, f"{path}_log"):
            _write_log(spark, path, ctx.data_dir, {})
        sizes = [n for n, _ in now.values()]
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sum(sizes) // TASK_ROWS))
        write_table(resolve_deliveries(rx, ctx.data_week, tasks).select(*TABLE_SCHEMA.names), path, ("week_ending",), ("record_id",),
                    tasks=tasks, pieces=max(1, -(-max(sizes, default=0) // TASK_ROWS)))
    if rebuild or changed:
        _write_log(spark, path, ctx.data_dir, now)
    return read_table(spark, path, TABLE_SCHEMA).withColumn("age", age_of("week_ending", ctx.data_week))
