"""Exact top-k search by inner product with KD-trees.

The vectors of each task are packed into shards, and every shard gets a KD-tree: median splits along
the widest side, with the tight bounding box of each node.  The largest inner product that a box allows
takes the place of a distance, so a traversal opens the most promising box first and stops when no box
left can beat the k-th best vector so far.  A query first searches its own shard; the k-th score found
there goes with it to all other shards, where most of the boxes then need no look inside.

Queries travel in blocks of bounded size, and no vector leaves the task that holds it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreports.llm.text import read_table
from fieldreports.llm.vectors import complete, matrix

_FOUND = "found array<struct<score:bigint,vec_id:bigint>>"


class Tree(NamedTuple):
    """KD-tree over the rows of ``points``; node 0 is the root, and a leaf is its own ``left``."""
    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least_id: np.ndarray
    left: np.ndarray
    right: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def plant(ids: np.ndarray, points: np.ndarray, leaf: int = 64) -> Tree:
    """Split at medians until a node has at most ``leaf`` points or equal points only."""
    order, nodes, waiting = np.arange(len(ids)), [], [(0, len(ids), -1, 0)]
    while waiting:
        start, stop, parent, side = waiting.pop()
        inside = points[order[start:stop]]
        low, high = inside.min(0), inside.max(0)
        if parent >= 0:
            nodes[parent][4 + side] = len(nodes)
        nodes.append([low, high, ids[order[start:stop]].min(), start, len(nodes), len(nodes), stop])
        spread = high - low
        if stop - start > leaf and spread.max(initial=0) > 0:
            half = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(inside[:, spread.argmax()], half)]
            here = len(nodes) - 1
            waiting += [(start + half, stop, here, 1), (start, start + half, here, 0)]
    low, high, least, start, left, right, stop = map(np.array, zip(*nodes))
    width = np.result_type(np.min_scalar_type(points.min(initial=0)), np.min_scalar_type(points.max(initial=0)))
    return Tree(ids[order], points[order].astype(width), low, high, least, left, right, start, stop)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    return min(a.shape[-1], b.shape[-1])  # a component that one side lacks counts as zero


def search(tree: Tree, ids: np.ndarray, queries: np.ndarray, best: list[list[tuple[int, int]]]) -> None:
    """Improve ``best``, a heap of (score, -id) for each query, by the vectors of ``tree``.

    Every heap is full from the start; what it holds, real or not, is what a vector has to beat.  Ties go
    to the smaller id.  Arithmetic is exact as long as scores fit 63 bits.
    """
    d = _common(tree.points, queries)
    queries, low, high, points = queries[:, :d], tree.low[:, :d], tree.high[:, :d], tree.points[:, :d]
    largest = float(np.abs(queries).max(initial=0)) * max(np.abs(low).max(initial=0), np.abs(high).max(initial=0))
    kind = np.float64 if largest * d < 2 ** 53 else np.int64
    queries, points = queries.astype(kind), points.astype(kind)
    bounds = np.maximum(queries, 0) @ high.astype(kind).T + np.minimum(queries, 0) @ low.astype(kind).T
    least, left, right = tree.least_id.tolist(), tree.left.tolist(), tree.right.tolist()
    for own, query, bound, heap in zip(ids.tolist(), queries, bounds.tolist(), best):
        waiting = [(-bound[0], least[0], 0)]
        while waiting:
            minus, low_id, node = heappop(waiting)
            if (-minus, -low_id) <= heap[0]:
                break
            if left[node] != node:
                for child in (left[node], right[node]):
                    if bound[child] >= heap[0][0]:
                        heappush(waiting, (-bound[child], least[child], child))
                continue
            start, stop = tree.start[node], tree.stop[node]
            scores = points[start:stop] @ query
            good = np.flatnonzero(scores >= heap[0][0])
            for score, vec_id in zip(scores[good].tolist(), tree.ids[start:stop][good].tolist()):
                if vec_id != own:
                    heappushpop(heap, (score, -vec_id))


_NOTHING = (-float("inf"), 0)


def _found(heap: list[tuple[int, int]], known: tuple[int, int] = _NOTHING) -> list[dict[str, int]]:
    return [{"score": int(s), "vec_id": -i} for s, i in heap if (s, i) != known]


def _build(k: int, shard_size: int):
    """Pack the vectors of a task into trees and let each query search the tree it lies in."""
    schema = pa.schema([("shard", pa.int64()), ("tree", pa.binary()), ("query_id", pa.int64()), ("point", pa.list_(pa.int64())),
                        ("found", pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())])))])

    def rows(batches: list[pa.RecordBatch], shard: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table["id"].to_numpy()
        points = matrix(table["point"].combine_chunks())
        tree = plant(ids, points)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "tree": pickle.dumps(tuple(tree))}], schema)
        asking = np.flatnonzero(table["asks"].to_numpy())
        for part in np.array_split(asking, len(asking) // 1024 + 1):
            best = [[_NOTHING] * k for _ in part]
            search(tree, ids[part], points[part], best)
            yield pa.RecordBatch.from_pylist([
                {"shard": shard, "query_id": i, "point": p, "found": _found(heap)}
                for i, p, heap in zip(ids[part].tolist(), points[part].tolist(), best)], schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, shard = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, shard_size - size)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                size += part.num_rows
                if size == shard_size:
                    yield from rows(waiting, shard)
                    waiting, size, shard = [], 0, shard + 1
        if size:
            yield from rows(waiting, shard)

    return build


def _visit(block, k: int):
    """Let a block of queries search all trees of a task, each tree tightening what the next has to beat."""
    schema = pa.schema([("query_id", pa.int64()), ("score", pa.int64()), ("vec_id", pa.int64())])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points, home, known = block.value
        best = [[bar] * k for bar in known]
        for batch in batches:
            for shard, packed in zip(batch["shard"].to_pylist(), batch["tree"]):
                tree = Tree(*pickle.loads(packed.as_py()))
                away = np.flatnonzero(home != shard)
                for part in np.array_split(away, len(away) // 1024 + 1):
                    search(tree, ids[part], points[part], [best[i] for i in part.tolist()])
        found = [(i, int(s), -v) for i, heap, bar in zip(ids.tolist(), best, known) for s, v in heap if (s, v) != bar]
        for at in range(0, len(found), 10000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found[at: at + 10000])], schema=schema)

    return visit


def nearest(vectors: DataFrame, asks: Column, k: int = 10, scale: float = 1024, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_size: int = 16384, block_bytes: int = 1 << 24) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row where ``asks`` holds.

    Components are rounded down to multiples of 1 / ``scale`` and scores are integers in units of
    1 / ``scale``², so that equal scores are equal everywhere; ties go to the smaller id.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``.  Rows without an id, and vectors that are null or hold a null or
    non-finite component, take no part.  No row with the query's own id is a candidate; other repeated rows
    all are, and a repeated query is answered once.  Missing components of shorter vectors count as zero.
    """
    vector = F.col(vector_col)
    rows = vectors.where(F.col(id_col).isNotNull() & complete(vector)).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("point"))
    built = rows.mapInArrow(_build(k, shard_size), f"shard long, tree binary, query_id long, point array<bigint>, {_FOUND}").checkpoint()
    queries = built.where("query_id is not null").dropDuplicates(["query_id"])
    trees = built.where("tree is not null").select("shard", "tree")
    n, width = queries.agg(F.count("*"), F.coalesce(F.max(F.size("point")), F.lit(0))).first()
    blocks = n * (8 * width + 100 * k) // block_bytes + 1
    results = queries.select("query_id", F.inline("found")).select("query_id", "score", "vec_id")
    for number in range(blocks if n else 0):
        part = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == number).toArrow()
        if not part.num_rows:
            continue
        last = [min((x["score"], -x["vec_id"]) for x in found) if len(found) == k else _NOTHING for found in part["found"].to_pylist()]
        block = vectors.sparkSession.sparkContext.broadcast(
            (part["query_id"].to_numpy(), matrix(part["point"].combine_chunks()), part["shard"].to_numpy(), last))
        results = results.union(trees.mapInArrow(_visit(block, k), "query_id long, score long, vec_id long").checkpoint())
        block.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
