"""Mixing sources to target weights by capped water-filling.

Every source has a weight and gets its share of the mix.  A source whose share would repeat it more than
``max_epochs`` times is clamped there, and what it cannot take is shared among the others by
weight, until no source is above its cap.  Whole repetitions are then taken of every document and the
fraction that remains is filled with documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreports.llm.text import WORD, read_table


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``): its part of ``total``.

    Each round shares out what the clamped sources leave and clamps those above their cap.  The driver
    sees two sums for a round, whatever the number of sources.
    """
    level, clamped = 0.0, -1
    cap = F.col("source_size") * max_epochs
    while True:
        above = F.col("weight") * level >= cap
        n, free, used = sources.agg(F.count_if(above), F.sum(F.when(~above, F.col("weight"))),
                                    F.sum(F.when(above, cap))).first()
        if n == clamped or not free:
            return sources.withColumn("target", F.when(F.lit(not free), cap).otherwise(F.least(cap, F.col("weight") * level)))
        level, clamped = (total - (used or 0)) / free, n


def mix(docs: DataFrame, weights: DataFrame, epochs: float, max_epochs: float = 2.0, seed: int = 17,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", bins: int = 4096) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has ``source`` and ``weight``; the mix holds ``epochs`` times all words.  Returns one row
    per input row: the id, ``row_hash`` (of id and text), ``size`` (words), ``source_size``, ``target`` and
    ``repeats``.  A null source is a source.  Documents without words and those of a source without weight
    are taken no time.  An empty table gives an empty result.

    The random order of a source is cut into ``bins``.  Sums of sizes by bin tell where the
    fraction ends, and only the documents of that one bin are ranked, so no task holds a whole source.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("row_hash"),
        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    rows = (rows.withColumn("order", F.xxhash64(F.lit(seed), "row_hash"))
            .withColumn("bin", F.pmod("order", F.lit(bins)).cast("int")).checkpoint())
    by_bin = rows.groupBy("source", "bin").agg(F.sum("size").alias("in_bin")).checkpoint()
    sizes = by_bin.groupBy("source").agg(F.sum("in_bin").alias("source_size"))
    sizes = sizes.join(weights.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
    sizes = sizes.select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")).checkpoint()
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    plan = (fill_targets(sizes, total * epochs, max_epochs)
            .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")))
    before = F.sum("in_bin").over(Window.partitionBy("source").orderBy("bin")) - F.col("in_bin")
    bin_plan = (by_bin.withColumn("before", before).withColumnRenamed("source", "s")
                .join(plan, F.col("s").eqNullSafe(F.col("source")))
                .select("s", F.col("bin").alias("b"), "before", "in_bin", "source_size", "target", "whole", "part"))
    rows = rows.join(bin_plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    inside = F.col("before") + F.col("in_bin") <= F.col("part")
    split = ~inside & (F.col("before") < F.col("part"))
    reached = F.sum("size").over(Window.partitionBy("source", "bin").orderBy("order", "id")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    last = rows.where(split).withColumn("extra", F.col("before") + reached - F.col("size") / 2 <= F.col("part"))
    rest = rows.where(~split).withColumn("extra", inside)
    return last.unionByName(rest).select(
        F.col("id").alias(id_col), "row_hash", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + F.col("extra").cast("int")).otherwise(0).alias("repeats"))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources of ``docs`` in their order by code point, null last, repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (docs.select("source").distinct()
            .select("source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).alias("weight")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all words takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    found = mix(docs, cycled_weights(docs), 1.5)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mixed(docs: DataFrame, epochs: float = 1.5) -> DataFrame:
    """``docs`` as the mix takes them, repeated documents as repeated rows, in the same columns."""
    found = (mix(docs, cycled_weights(docs), epochs).where("repeats > 0")
             .groupBy("row_hash").agg(F.sum("repeats").alias("_all"), F.count("*").alias("_rows")))
    row = F.xxhash64("doc_id", "text")
    # Verbatim repeats share a hash; each takes an equal part, rounded up, of what they take together.
    times = F.ceil(F.col("_all") / F.col("_rows")).cast("int")
    return (docs.join(found, row == F.col("row_hash")).withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
            .select(*docs.columns))
