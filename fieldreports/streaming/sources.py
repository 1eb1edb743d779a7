"""Streaming reads of the input tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldreports.session import output_root
from fieldreports.sources.schemas import SCHEMAS


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: a folder of Parquet files, or one Parquet file in ``data_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


GENERATION_PREFIX = "_generation_"


def table_generation(spark: SparkSession, table: str) -> str:
    """The table's generation id, kept as an empty marker file in the table folder.

    A table folder without a marker (a new or removed table) gets a fresh id,
    so its stream starts from a fresh checkpoint instead of resuming one whose
    output is gone.  Spark ignores files starting with '_' when reading.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(table)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder):
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(GENERATION_PREFIX):
                return name[len(GENERATION_PREFIX):]
    generation = uuid.uuid4().hex
    fs.mkdirs(folder)
    fs.createNewFile(jvm.org.apache.hadoop.fs.Path(folder, GENERATION_PREFIX + generation))
    return generation


def stream_locations(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None,
                     companions: tuple[str, ...] = ()) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a stream over one source folder.

    The table is keyed by the source path, so a different source never mixes
    in; the checkpoint lies beside the table, keyed by its generation, so another
    application writing the same table resumes from its checkpoint and a new or removed
    table starts afresh.  ``companions`` are suffixes of sibling tables the
    same stream writes; their generations key the checkpoint too.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    table = f"{output_root(spark, out_dir)}/streams/{key}/{name}"
    table_key = hashlib.sha1(table.encode()).hexdigest()[:16]
    generations = "-".join(table_generation(spark, t) for t in (table, *[table + c for c in companions]))
    checkpoint = f"{output_root(spark, out_dir)}/streams/_checkpoints/{table_key}/{generations}/{name}"
    return table, checkpoint
