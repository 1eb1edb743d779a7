"""URL lists: a blocked Bloom filter passes possible hits to an exact join.

A list entry is a host and the beginning of a path, such as ``example.org/es/``.  It covers the host
with all its subdomains and every path that begins so.  A URL is looked up under each of its
parent hosts and each path length that the list uses; the Bloom filter discards nearly all of these keys
inside the scan, and a hash join with the list removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.llm.bloom import build_bloom, might_contain
from fieldreports.llm.text import read_table

#: Entries of the shipped list: which parts of the crawl to take.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Find the longest entry of ``rules`` (``rule``, ``verdict``) that covers each URL.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (null if none) and ``verdict``
    (``default`` without a rule).  Null and malformed URLs have an empty host and match nothing.  Of
    repeated entries the one with the smallest verdict counts.  ``rules`` may be of any size: only the
    filter, of bounded size, is broadcast on purpose.
    """
    rules = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("found"))
    bloom = build_bloom(rules.select(F.xxhash64("rule").alias("h")), "h")
    slash = F.locate("/", "rule")
    lengths = sorted(r[0] for r in rules.where(slash > 0).select(F.length("rule") - slash + 1).distinct().collect())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owner = [], []
            for i, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
                labels = host.split(".")
                for k in range(len(labels)):
                    keys += [".".join(labels[k:]) + path[:n] for n in lengths if n <= len(path)]
                owner += [i] * (len(keys) - len(owner))
            # Seed 42 is that of Spark's own xxhash64, with which the list was hashed.
            hashes = np.array([xxhash.xxh64_intdigest(k.encode(), 42) for k in keys], np.uint64)
            hits = [[] for _ in range(batch.num_rows)]
            for j in np.flatnonzero(might_contain(bloom.value, hashes)):
                hits[owner[j]].append(keys[j])
            yield batch.append_column("hits", pa.array(hits, pa.list_(pa.string())))

    host, path = host_and_path(F.col(url_col))
    kind = dict(pages.dtypes)[id_col]
    probed = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
              .mapInArrow(probe, f"id {kind}, host string, path string, hits array<string>")
              .withColumn("row", F.monotonically_increasing_id()))
    looked_up = probed.select("row", "id", "host", "path", F.explode_outer("hits").alias("rule")).join(rules, "rule", "left")
    best = F.max(F.when(F.col("found").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "found")))
    return (looked_up.groupBy("row").agg(*[F.first(c).alias(c) for c in ("id", "host", "path")], best.alias("best"))
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.found", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the verdict of the shipped list on its URL."""
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
