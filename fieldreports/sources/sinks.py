"""Writing report tables.

Two write shapes cover every table:

* ``write_table`` replaces a whole table (the resolved facts, the weekly
  fact table, the quarantine list).
* ``write_week`` replaces one data week of a table.  The week is its own
  directory ``data_week=<date>`` under the table, written with Spark's
  overwrite mode; other weeks are sibling directories and stay untouched, and
  a rerun leaves no bundle or sheet of an earlier run behind.

``write_text_files`` exports rows as files for readers without Spark.

All are idempotent: rerunning after a stop rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

#: Rows of the fact tables, about 150 bytes each, that a task can sort in memory.
TASK_ROWS = 250_000


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), order_by: tuple[str, ...] = (),
                keep_others: bool = False, tasks: int | None = None, pieces: int = 1) -> None:
    """Replace the table at ``path``, or with ``keep_others`` only the partitions ``df`` has rows for.

    A partitioned table is first range-partitioned on its partition columns
    plus ``order_by``: each task then writes a contiguous slice, so the file
    count stays near the task count plus the partition count, and a large
    partition still spreads over several tasks.  Rows are sorted by the same
    keys inside each task, which is also the order the writer needs.

    Ranges are found by a first run over ``df``.  Where that is costly, ``tasks`` deals the rows over
    so many tasks by hash instead, each partition in up to ``pieces`` files.
    """
    if partition_by:
        keys = (*partition_by, *order_by)
        piece = F.pmod(F.xxhash64(*order_by), F.lit(pieces)) if order_by else F.lit(0)
        df = df.repartition(tasks, *partition_by, piece) if tasks else df.repartitionByRange(*keys)
        df = df.sortWithinPartitions(*keys)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def week_path(root: str, data_week: dt.date) -> str:
    return f"{root.rstrip('/')}/data_week={data_week.isoformat()}"


def write_week(df: DataFrame, root: str, data_week: dt.date, partition_by: tuple[str, ...] = (),
               order_by: tuple[str, ...] = ()) -> None:
    """Replace the rows of one data week; ``df`` may carry a data_week column, which is dropped."""
    body = df.drop("data_week") if "data_week" in df.columns else df
    write_table(body, week_path(root, data_week), partition_by, order_by)


def write_text_files(lines: DataFrame, names: dict[int, str], folder: str) -> None:
    """Replace ``folder`` by one text file for each entry of ``names`` (number to path below ``folder``).

    ``lines`` has ``file`` (a number of ``names``), ``line_no`` and ``line``; a file's lines are written in order
    by one task, which streams them from a sort on disk.  Spark names its files itself, so each is
    moved to its own name afterwards; a rerun after a stop starts from an empty folder.
    """
    spark = lines.sparkSession
    ordered = lines.repartition("file").sortWithinPartitions("file", "line_no").select("file", "line")
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("file").text(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for number, name in names.items():
        written, target = path(f"{folder}/file={number}"), path(f"{folder}/{name}")
        (part,) = [f.getPath() for f in fs.listStatus(written) if not f.getPath().getName().startswith(("_", "."))]
        fs.mkdirs(target.getParent())
        if not fs.rename(part, target):
            raise OSError(f"could not name {target}")
        fs.delete(written, True)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table with the schema it was written with (partition columns included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_week(spark: SparkSession, root: str, data_week: dt.date, schema: StructType) -> DataFrame:
    """Read one week of a week-partitioned table, data_week column included."""
    fields = [f for f in schema.fields if f.name != "data_week"]
    full = StructType([*fields, StructField("data_week", DateType(), True)])
    return spark.read.schema(full).option("basePath", root).parquet(week_path(root, data_week))


def read_written_week(spark: SparkSession, root: str, data_week: dt.date) -> DataFrame:
    """Read one week of a table written by ``write_week``, taking the schema from its files."""
    return spark.read.option("basePath", root).parquet(week_path(root, data_week))
