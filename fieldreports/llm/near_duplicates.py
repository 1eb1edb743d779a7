"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with the same set of word shingles form one class.  Every class gets a MinHash signature,
and the forest sorts all signatures in several orders, each starting at other positions of the
signature.  In an order, classes that share a prefix of ``_LEAST`` positions form a region, and a
class is compared with its nearest neighbours there: in a small region those are all others, in a
crowded one the sort has moved the classes with the longest common prefix next to it, so the
depth adapts to the region.  Neighbours whose signatures are clearly too different are left at that; the
others are confirmed on their full shingle sets, and linked documents are joined into components.

Regions with more classes than that are then searched farther, with a sharper sketch of each class.  First each class
is compared with the one of another component that is most like it, again and again until no link is found.  Copies of
one text are linked by then, so few classes are left apart, and a last search confirms every pair of components'
classes that may be similar enough, not only the best.  A global range sort spreads a crowded region over many tasks,
and only sets of classes with a candidate are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.llm.bloom import build_bloom, might_contain
from fieldreports.llm.components import connected_components
from fieldreports.llm.shingles import shingle_sets
from fieldreports.llm.text import read_table, utf8

#: Positions of a signature that a region shares, and positions used to sort within it.
_LEAST, _DEPTH = 4, 12
#: Share of equal positions that two classes need before their sets are compared.  Of 80 positions, sets that
#: overlap by 80 % share fewer than this once in some 40,000 cases.
_ALIKE = 0.62
#: Bits of the sharper sketch, and places that a crowded region is searched from each class.
_MARKS, _FAR = 2048, 1000


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signer(size: int, orders: int) -> Column:
    """UDF: number of shingles, 16-byte id of the set and signature of a text.

    ``signature`` has two bytes for each position, to sort by.  ``sketch``, to compare, has the number of
    shingles in four bytes and four other bits for each position.
    """
    names = ["set_id", "signature", "sketch"]
    kind = pa.struct([("n", pa.int64()), *[(name, pa.binary()) for name in names]])
    factors = np.random.default_rng(11).integers(1, 2**63, (orders * _LEAST, 1), np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, ids, signatures, sketches = [], [], [], []
            for found in shingle_sets(texts, size):
                counts.append(len(found))
                ids.append(_set_id(found))
                low = None
                for at in range(0, len(found), 4096):
                    part = (found[at: at + 4096] * factors).min(axis=1)
                    low = part if low is None else np.minimum(low, part)
                signatures.append(None if low is None else (low >> np.uint64(7)).astype(">u2").tobytes())
                bits = None if low is None else (low >> np.uint64(23)).astype(np.uint8).reshape(2, -1) & 15
                sketches.append(None if low is None else np.uint32(len(found)).tobytes() + (bits[0] | bits[1] << 4).tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), *[pa.array(c, pa.binary()) for c in (ids, signatures, sketches)]],
                fields=list(kind))

    return F.arrow_udf(sign, "n long, set_id binary, signature binary, sketch binary").asNondeterministic()


def pairs_of(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(a < b, a, b), pa.binary()), pa.array(np.where(a < b, b, a), pa.binary())], ["a", "b"])


def _in_orders(classes: DataFrame, orders: int, parts: int, *carried: str) -> DataFrame:
    """``place``: one sortable value of fixed width for each class and order, of order, key and class; ``rest``: ``carried``.

    The driver gathers a sample of what is sorted by, several hundred values for each partition, so that has to be short.
    """
    twice = F.concat("signature", "signature")
    places = F.array(*[
        F.concat(F.lit(bytes([t])), F.substring(twice, 1 + 2 * _LEAST * t, 2 * _DEPTH), "set_id")
        for t in range(orders)
    ])
    return (classes.select(F.explode(places).alias("place"), F.concat(*carried).alias("rest"))
            .repartitionByRange(parts, "place").sortWithinPartitions("place"))


def _windows(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted places batch by batch, each with the last ``reach`` before it.

    Yields how many are repeated, their classes, regions and numbers of shingles, and the bytes after these.
    """
    at_id = 1 + 2 * _DEPTH
    rows: list[bytes] = []
    for batch in batches:
        old = len(rows)
        rows += map(add, batch["place"].to_pylist(), batch["rest"].to_pylist())
        if len(rows) > old:
            table = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
            ids = np.array([row[at_id: at_id + 16] for row in rows], object)
            region = table[:, : 1 + 2 * _LEAST]
            regions = np.cumsum(np.r_[False, (region[1:] != region[:-1]).any(axis=1)])
            sizes = table[:, at_id + 16: at_id + 20].copy().view(np.uint32)[:, 0].astype(np.int64)
            yield old, ids, regions, sizes, table[:, at_id + 20:]
        rows = rows[-reach:]


def _alike_in_size(here: np.ndarray, lag: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Those places ``here`` whose sets can overlap enough with the ones ``lag`` places before."""
    x, y = sizes[here], sizes[here - lag]
    return here[100 * np.minimum(x, y) >= percent * np.maximum(x, y)]


def _candidates(classes: DataFrame, orders: int, reach: int, percent: int) -> DataFrame:
    """Pairs (a, b) of similar classes of one region, up to ``reach`` places from each other in an order.

    A class of a region too large to be compared with all others there is also paired with itself.
    """
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for old, ids, regions, sizes, bits in _windows(batches, reach):
            if len(ids) > reach:
                far = np.flatnonzero(regions[reach:] == regions[:-reach])
                crowded = np.unique(far[:, None] + np.arange(reach + 1))
                yield pairs_of(ids[crowded], ids[crowded])
            for lag in range(1, reach + 1):
                here = np.arange(max(old, lag), len(ids))
                here = _alike_in_size(here[regions[here] == regions[here - lag]], lag, sizes, percent)
                unlike = bits[here] ^ bits[here - lag]
                alike = ((unlike & 15 == 0).mean(axis=1) + (unlike >> 4 == 0).mean(axis=1)) / 2
                here = here[alike >= _ALIKE]
                yield pairs_of(ids[here], ids[here - lag])

    return _in_orders(classes, orders, parts, "sketch").mapInArrow(pair_up, "a binary, b binary").distinct()


def _marked(sets: DataFrame) -> DataFrame:
    """``set_id`` and ``marks`` of each set: one bit from each of ``_MARKS`` MinHash positions.

    Of two sets with similarity s, a share of (1 - s) / 2 of the bits differs on average.
    """
    factors = np.random.default_rng(13).integers(1, 2**63, (_MARKS, 1), np.uint64) | np.uint64(1)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for found in batch["shingles"]:
                found, low = found.values.to_numpy().view(np.uint64), np.full(_MARKS, 2**64 - 1, np.uint64)
                for at in range(0, len(found), 256):
                    low = np.minimum(low, (found[at: at + 256] * factors).min(axis=1))
                marks.append(np.packbits((low >> np.uint64(30) & np.uint64(1)).astype(bool)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(marks, pa.binary())], ["set_id", "marks"])

    return sets.mapInArrow(mark, "set_id binary, marks binary")


def _far_candidates(classes: DataFrame, orders: int, percent: int, every: bool) -> DataFrame:
    """Pairs (a, b) of classes of one region but of different ``root``, up to ``_FAR`` places from each other.

    Pairs whose ``marks`` differ by three standard deviations more than those of sets that are just similar enough are
    left out.  Of the others, each class keeps the one most like it in each order, or all with ``every``.
    """
    differs = (1 - percent / 100) / 2
    limit = _MARKS * differs + 3 * (_MARKS * differs * (1 - differs)) ** 0.5
    # Few classes stay in few tasks, as those on both sides of a border are not compared in that order.
    parts = min(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + classes.count() * orders // 20_000)

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for old, ids, regions, sizes, rest in _windows(batches, _FAR):
            marks = rest[:, : _MARKS // 8].copy().view(np.uint64)
            roots = np.unique(rest[:, _MARKS // 8:].copy().view("V16")[:, 0], return_inverse=True)[1]
            least, other = np.full(len(ids), _MARKS), np.full(len(ids), -1)
            for lag in range(1, _FAR + 1):
                here = np.arange(max(old, lag), len(ids))
                here = here[regions[here] == regions[here - lag]]
                if not len(here):
                    break  # regions are contiguous: none reaches farther
                here = _alike_in_size(here[roots[here] != roots[here - lag]], lag, sizes, percent)
                unlike = np.bitwise_count(marks[here] ^ marks[here - lag]).sum(axis=1, dtype=np.int64)
                here, unlike = here[unlike <= limit], unlike[unlike <= limit]
                if every:
                    if len(here):
                        yield pairs_of(ids[here], ids[here - lag])
                    continue
                for a, b in ((here, here - lag), (here - lag, here)):
                    better = unlike < least[a]
                    least[a[better]], other[a[better]] = unlike[better], b[better]
            here = np.flatnonzero(other >= 0)
            yield pairs_of(ids[here], ids[other[here]])

    carried = classes.withColumn("shingles", F.substring("sketch", 1, 4))
    return _in_orders(carried, orders, parts, "shingles", "marks", "root").mapInArrow(pair_up, "a binary, b binary").distinct()


def _full_sets(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """The shingle sets of the ``chosen`` classes, built anew from one text of each.

    A Bloom filter over these texts' hashes lets the scan drop all others before any shuffle.
    """
    bloom = build_bloom(chosen.select("row_hash"), "row_hash")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].filter(pa.array(might_contain(bloom.value, batch["row_hash"].to_numpy())))
            for at in range(0, len(texts), 500):
                sets = list(shingle_sets(texts[at: at + 500], size))
                ends = np.cumsum([0] + [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))],
                    ["set_id", "shingles"])

    return (docs.select("row_hash", "text").mapInArrow(gather, "set_id binary, shingles array<long>")
            .dropDuplicates(["set_id"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full shingle sets overlap by at least ``percent`` of their union."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(both * 100 >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def _rooted(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with the roots that they have once ``links`` (a, b) between present roots are followed."""
    merged = connected_components(links).toDF("root", "merged")
    return (classes.join(merged, "root", "left")
            .select("set_id", "signature", "sketch", F.coalesce("merged", "root").alias("root")).checkpoint())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80, orders: int = 20, neighbours: int = 6) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles overlap by ``percent`` of their union or more.

    Returns one row per input row: the id, ``row_hash`` (of id and text), ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (true for the group's row with the smallest
    id; of rows that share it, for those with one and the same text).  Null and empty texts and texts
    without words have no shingles and are groups of their own.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_hash"),
                       utf8(text_col).alias("text"))
    signed = (docs.select("id", "row_hash", _signer(size, orders)("text").alias("s"))
              .select("id", "row_hash", "s.*").checkpoint())
    classes = (signed.where("n > 0").groupBy("set_id")
               .agg(F.min(F.struct("id", "row_hash", "signature", "sketch")).alias("first"))
               .select("set_id", "first.*").checkpoint())
    pairs = _candidates(classes, orders, neighbours, percent).checkpoint()
    crowd = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id").checkpoint()
    sets = _full_sets(docs, crowd, size).checkpoint()
    crowd = _rooted(crowd.withColumn("root", F.col("set_id")), _confirmed(pairs.where("a <> b"), sets, percent))
    unfinished = pairs.where("a = b").select(F.col("a").alias("set_id"))
    marks = _marked(sets.join(unfinished, "set_id", "left_semi")).checkpoint()
    every = False
    while True:
        found = _far_candidates(crowd.join(marks, "set_id"), orders, percent, every)
        more = _confirmed(found, sets, percent).checkpoint()
        linked = not more.isEmpty()
        if linked:
            root = crowd.select("set_id", "root")
            crowd = _rooted(crowd, more.join(root.toDF("a", "x"), "a").join(root.toDF("b", "y"), "b")
                            .select(F.col("x").alias("a"), F.col("y").alias("b")))
        if every:
            break
        every = not linked
    roots = crowd.select(F.col("set_id").alias("node"), "root")
    groups = classes.join(roots, F.col("set_id") == F.col("node"))
    stays = groups.groupBy("root").agg(F.min(F.struct("id", "row_hash")).alias("stays"))
    groups = groups.join(stays, "root").select("set_id", "stays")
    alone = classes.join(groups, "set_id", "left_anti").select("set_id", F.struct("id", "row_hash").alias("stays"))
    return signed.join(groups.union(alone), "set_id", "left").select(
        F.col("id").alias(id_col), "row_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("stays.id")).otherwise(F.col("id")).alias("component_id"),
        ((F.col("n") == 0) | F.col("stays").eqNullSafe(F.struct("id", "row_hash"))).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group it belongs to, on four-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), size=4)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, in the same columns.

    Verbatim repeats of the row that stays are dropped as well.
    """
    found = near_duplicates(docs).select("row_hash", "kept").checkpoint()  # read three times
    row = F.xxhash64("doc_id", "text")
    dropped = found.where(~F.col("kept")).select(F.col("row_hash").alias("_dropped")).distinct()
    rest = docs.join(dropped, row == F.col("_dropped"), "left_anti")
    repeats = found.where("kept").groupBy("row_hash").count().where("count > 1")
    if repeats.isEmpty():
        return rest
    return rest.withColumn("_row", row).dropDuplicates(["_row"]).select(*docs.columns)
