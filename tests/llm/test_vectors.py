"""Vector search and whitening against plain numpy versions, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldreports.llm import vector_search, whitening

SCHEMA = "vec_id long, embedding array<double>, score string, n int"


def table(spark, rows):
    """Vectors with columns named like results."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """A third of all vectors are equal; others are null, empty, incomplete, short or very large."""
    random = np.random.default_rng(3)
    rows = [(i, [0.5, -0.25, 0.125, 0.0] if i % 3 == 0 else random.normal(size=4).round(2).tolist()) for i in range(300)]
    rows += [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [float("nan")] * 4), (403, [float("inf"), 0.0, 0.0, 0.0]),
             (404, []), (405, [1.0, 2.0]), (406, [3e4, -3e4, 1.0, 1.0]), (407, [-1e5, 1e5, 0.0, 0.5]), (7, [0.0, 0.0, 1.0, 0.0]), (None, [9.0] * 4)]
    return rows


def nearest_by_hand(rows, asks, k):
    points = {}
    for at, (i, v) in enumerate(rows):
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            points[at] = (i, [int(np.floor(1024 * x)) for x in v] + [0] * (4 - len(v)))
    expected = set()
    for i, q in {i: q for i, q in reversed(points.values()) if asks(i)}.items():
        scores = sorted((-sum(a * b for a, b in zip(q, p)), j) for j, p in points.values() if j != i)
        expected |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k])}
    return expected


@pytest.mark.parametrize("shard_size, block_bytes", [(16384, 1 << 24), (40, 1 << 12)])
def test_nearest(spark, odd_rows, shard_size, block_bytes):
    found = vector_search.nearest(table(spark, odd_rows), F.col("vec_id") % 5 == 0, 10, shard_size=shard_size, block_bytes=block_bytes)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == nearest_by_hand(odd_rows, lambda i: i % 5 == 0, 10)


def test_nearest_of_few(spark):
    assert vector_search.nearest(table(spark, []), F.col("vec_id") % 5 == 0).collect() == []
    assert vector_search.nearest(table(spark, [(5, [1.0])]), F.col("vec_id") % 5 == 0).collect() == []
    found = vector_search.nearest(table(spark, [(5, [1.0]), (6, [2.0]), (7, [-1.0])]), F.col("vec_id") == 5, scale=1)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(5, 1, 6, 2), (5, 2, 7, -1)]


def test_traversal_opens_few_boxes_of_clustered_points():
    random = np.random.default_rng(1)
    points = np.vstack([random.integers(-5, 5, (500, 3)) + 1000 * corner for corner in np.eye(3, dtype=int)])
    tree = vector_search.plant(np.arange(1500), points, leaf=16)
    assert (tree.stop - tree.start)[tree.left == np.arange(len(tree.left))].max() <= 16
    opened = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice) and at.start is not None:
                opened.append(at)
            return super().__getitem__(at)

    best = [[(-float("inf"), 0)] * 3]
    vector_search.search(tree._replace(ids=tree.ids.view(Watched)), np.array([-1]), np.array([[1000, 0, 0]]), best)
    scores = points @ [1000, 0, 0]
    assert sorted(best[0], reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores)), reverse=True)[:3]
    assert len(opened) < 20


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 5.0, 1.0, 0.0]), np.diag([3.0, 2.0, 1.0]), np.ones((4, 4)), np.zeros((3, 3)), np.zeros((0, 0)), np.array([[2.0]]),
    *[(lambda a: a.T @ a)(np.random.default_rng(s).normal(size=(30, 12)) * 10.0 ** np.linspace(0, -4, 12)) for s in range(5)],
])
def test_eigenpairs(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert values == pytest.approx(expected[expected > 1e-12][:8], rel=1e-9)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * values).max(initial=0) < 1e-12 * max(1, np.abs(matrix).max(initial=0))


def test_pivots_count_eigenvalues():
    a = np.random.default_rng(2).normal(size=(9, 9))
    a += a.T
    values, form = np.linalg.eigvalsh(a), whitening.tridiagonal(a)
    for shift in np.linspace(-8, 8, 41):
        assert whitening.count_below(*form, shift) == (values < shift).sum()


def test_whitening(spark):
    random = np.random.default_rng(4)
    points = random.integers(-50, 50, (400, 5)) * [9, 5, 3, 1, 0] + 1_000_000
    rows = [(i // 2, v.tolist()) for i, v in enumerate(points)] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5)]
    found = whitening.whiten(table(spark, [(i, v and [x if x is None else float(x) for x in v]) for i, v in rows]), 3).collect()
    assert len(found) == 400 and {len(r.whitened) for r in found} == {3}
    n, total = 400, points.sum(0)
    assert sorted((r.vec_id, r.deviation) for r in found) == sorted((i // 2, int(((n * v - total) ** 2).sum())) for i, v in enumerate(points))
    result = np.array([r.whitened for r in found])
    assert np.abs(np.cov(result.T, bias=True) - np.eye(3)).max() < 1e-9 and found[0].identity_error < 1e-9
    spread = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    assert found[0].explained == pytest.approx(spread[:3] / spread.sum())


def test_whitening_without_variance(spark):
    assert whitening.whiten(table(spark, [])).collect() == []
    alone = whitening.whiten(table(spark, [(1, [3.0, 4.0]), (2, [3.0, 4.0])])).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in alone] == [(0, [], [], 0.0)] * 2
    assert whitening.whitened_components(table(spark, [(1, [3.0, 4.0])])).collect() == []
    with pytest.raises(ValueError):
        whitening.whiten(table(spark, [(1, [3.0, 4.0]), (2, [3.0])]))
