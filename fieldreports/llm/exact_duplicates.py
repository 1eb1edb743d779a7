"""Exact duplicates by a tree merge of digest runs.

Each input partition reduces its documents to a run: one entry for each digest of the normalised text,
with the smallest id and the number of copies.  Runs are then merged in rounds as in a binomial tree,
``ways`` of them at a time: partition numbers that agree but for their last digit share a merged run.
Every round keeps the smallest identifier of a digest and adds up the copies, so that however
often a text occurs, no merge reads more than ``ways`` entries for it.  Spark's sort and partial
aggregation do the merging, spread over the cluster by digest.

A digest is verified by the length of the text beside it: texts of different length never share
a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.llm.text import SPACE, read_table


def normalised(text_col: str = "text") -> Column:
    """The text with each run of white space replaced by one blank; null counts as empty.

    Single blanks, by far the most frequent runs, need no replacing.
    """
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), f"[{SPACE}]{{2,}}|[\\x09-\\x0D]", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ways: int = 16) -> DataFrame:
    """Group rows whose normalised texts are identical.

    Returns one row per input row: the id, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` (true for exactly one row of each group, one with the smallest id) and ``text_sha256``.
    Null ids come before all others; rows that repeat an id are told apart by their position.  An empty
    table gives an empty result.
    """
    text = normalised(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), F.sha2(text.cast("binary"), 256).alias("sha"), F.octet_length(text).alias("bytes"),
        F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run")).checkpoint()
    first = F.min(F.struct("id", "row")).alias("first")
    runs = rows.groupBy("run", "sha", "bytes").agg(first, F.count("*").alias("copies"))
    left = rows.rdd.getNumPartitions()
    while left > 1:
        runs = (runs.withColumn("run", F.floor(F.col("run") / ways)).groupBy("run", "sha", "bytes")
                .agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))
        left = -(-left // ways)
    groups = runs.select("sha", "bytes", "first", "copies")
    return rows.join(groups, ["sha", "bytes"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, in the same columns."""
    found = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    sha = F.sha2(normalised().cast("binary"), 256)
    rest = docs.withColumn("_text_sha", sha).join(
        found, (F.col("_text_sha") == F.col("_sha")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    repeats = docs.groupBy("doc_id").count().where("count > 1")
    if not repeats.isEmpty():  # only rows with the same id can still share a text
        rest = rest.dropDuplicates(["_text_sha"])
    return rest.select(*docs.columns)
