"""Whitening of embeddings by spectrum slicing.

The covariance is gathered in two passes over the vectors.  Its eigenvalues are then found one by one, from the
largest: the signs of the pivots in an LDLᵀ factorization of the shifted covariance count the eigenvalues
below the shift, halving isolates the wanted one, and Rayleigh quotient iteration converges to it
cubically.  The same counts on either side of the result certify its number.  The covariance is first
brought to tridiagonal form, which leaves the counts as they are and makes each of them cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreports.llm.vectors import complete, matrix


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = symmetric.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            a[k + 1:] -= np.outer(2 / size * v, v @ a[k + 1:])
            a[:, k + 1:] -= np.outer(a[:, k + 1:] @ v, 2 / size * v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_below(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Number of eigenvalues below ``shift``: the negative pivots of LDLᵀ of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    below, pivot = 0, 1.0
    for d, b in zip((diagonal - shift).tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = d - b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def leading_eigenpairs(symmetric: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    At most ``most``, and none whose eigenvalue can't be told from zero.
    """
    n = len(symmetric)
    diagonal, beside = tridiagonal(symmetric)
    reach = np.abs(symmetric).sum(1).max(initial=0)
    noise = 8 * n * np.finfo(float).eps * reach
    values, vectors = [], np.zeros((0, n))
    start = np.random.default_rng(5)
    while len(values) < min(most, n):
        wanted = n - len(values)  # so many eigenvalues are at most as large as this one
        low, high = noise, reach + noise
        if count_below(diagonal, beside, low) >= wanted:
            break
        found = None
        while found is None:
            middle = (low + high) / 2
            if count_below(diagonal, beside, middle) < wanted:
                low = middle
            else:
                high = middle
            close = high - low <= noise
            if close or count_below(diagonal, beside, high) - count_below(diagonal, beside, low) == 1:
                found = _iterate(symmetric, (low + high) / 2, start.standard_normal(n), vectors)
                if not close and not low - noise <= found[0] <= high + noise:
                    found = None  # it went to a neighbour: halve on
        value, vector = found
        if not count_below(diagonal, beside, value - 4 * noise) < wanted <= count_below(diagonal, beside, value + 4 * noise):
            raise ArithmeticError(f"eigenvalue {len(values) + 1} could not be certified")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _iterate(symmetric: np.ndarray, shift: float, vector: np.ndarray, known: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept at right angles to the vectors already known."""
    eye, size = np.eye(len(symmetric)), np.abs(symmetric).sum(1).max()
    for turn in range(50):
        try:
            vector = np.linalg.solve(symmetric - shift * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(symmetric - (shift + np.finfo(float).eps * size) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - known.T @ (known @ vector)
        vector = vector / np.linalg.norm(vector)
        applied = symmetric @ vector
        quotient = vector @ applied
        if np.linalg.norm(applied - quotient * vector) <= 4 * np.finfo(float).eps * size:
            break
        if turn:  # the first step only turns the random start towards the isolated eigenvalue
            shift = quotient
    return float(quotient), vector


def _scatter(centre: np.ndarray, axes: np.ndarray | None = None):
    """Sums of products of centred (and projected) components, one row for each pair and task."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = (matrix(batch["vector"]) - centre).astype(float)
            rows = rows if axes is None else rows @ axes.T
            total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "total"])

    return scatter


def _gather(vectors: DataFrame, width: int, centre: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """Sums over all vectors; the driver sees one number for each pair of dimensions."""
    sums = vectors.mapInArrow(_scatter(centre, axes), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    total = np.zeros((width, width))
    for i, j, value in sums.collect():
        total[i, j] = total[j, i] = value
    return total


def whiten(vectors: DataFrame, most: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project integer vectors on the leading axes of their covariance, each scaled to variance one.

    Returns one row per vector: the id, ``n`` (vectors fitted), ``deviation`` (sum over dimensions of the squared
    distance from the mean, times ``n``², exact), ``whitened`` and ``explained`` (arrays with an entry for
    each component) and ``identity_error`` (how far the covariance of the result is from the identity).

    Vectors that are null or hold a null or non-finite component are left out.  Repeated rows count as often as
    they occur.  Directions without variance have no component, so one vector alone, or equal ones, give
    empty arrays.  All vectors must have the same length.  Sums are taken around the nearest whole
    number to each mean, so a large common offset costs no digits.
    """
    rows = vectors.where(complete(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.try_cast("long")).alias("vector"))
    sums = np.array([r[1:] for r in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col"), F.count("*"))
                     .orderBy("pos").collect()], dtype=object).reshape(-1, 2)
    width, n = len(sums), int(sums[0, 1]) if len(sums) else 0
    if any(count != n for count in sums[:, 1]):
        raise ValueError("vectors differ in length")
    centre = np.array([(2 * s + n) // (2 * n) for s in sums[:, 0]], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums[:, 0], centre)], np.int64)  # sum of what rounding the mean left
    only = rows.select("vector")
    covariance = _gather(only, width, centre) / max(n, 1) - np.outer(rest / max(n, 1), rest / max(n, 1))
    values, axes = leading_eigenpairs(covariance, most)
    axes = axes / np.sqrt(values)[:, None]
    explained = (values / np.trace(covariance)).tolist() if len(values) else []
    mean = centre + rest / max(n, 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = matrix(batch["vector"]) - centre
            deviation = ((n * away - rest) ** 2).sum(1)
            if ((n * away.astype(float) - rest) ** 2).sum(1).max(initial=0) >= 2 ** 63:
                raise OverflowError("a deviation needs more than 63 bits")
            whitened = (away - rest / n) @ axes.T
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(deviation), pa.array(list(whitened), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    found = _gather(only, len(values), mean, axes) / max(n, 1)
    error = float(np.abs(found - np.eye(len(values))).max(initial=0))
    return rows.mapInArrow(project, f"id {rows.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>").select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_components(vectors: DataFrame, most: int = 32) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance."""
    return whiten(vectors, most).select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "found")
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "found.whitened", "found.explained", "identity_error")
