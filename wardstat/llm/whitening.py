"""Whitening of embeddings: uncorrelated components of equal variance.

The rows, less their mean, are reduced to one triangle of the size of a vector
squared: each task reduces its rows block by block with QR, and the tasks' triangles
are stacked and reduced again.  The triangle has the singular values and right
singular vectors of all rows, and no products of rows are summed, which would square
the rounding errors.  It is brought to two diagonals by Householder reflections; the
differential qd algorithm with shifts finds its singular values, and twisted
factorisations give the vector of each.  Only these last steps, on a matrix that does
not grow with the data, run on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

from wardstat.llm.shared import stored

#: Rows reduced together, and triangles of tasks merged by one task.
BLOCK, FAN = 4096, 64
EPS = float(np.finfo(float).eps)
#: Singular values this close to one another, relatively, have vectors that need to be made orthogonal.
CLOSE = 1e-3


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learns: ``directions`` holds a unit vector per column, largest variance first."""

    count: int
    totals: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrices(batches: Iterator[pa.RecordBatch], size: int | None = None) -> Iterator[np.ndarray]:
    """The batches' first column as matrices, one per length of vector, or of the length ``size`` only."""
    for batch in batches:
        column = batch.column(0)
        lengths = column.value_lengths().to_numpy()
        for length in [size] if size else np.unique(lengths):
            own = column.filter(pa.array(lengths == length))
            yield own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), length)


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors of the commonest length (of two equally common ones, the longer)."""
    def add(batches):
        sums: dict[int, tuple] = {}
        for rows in _matrices(batches):
            n, total = sums.get(rows.shape[1], (0, 0))
            sums[rows.shape[1]] = n + len(rows), total + rows.sum(0, dtype=np.int64 if kind == "long" else float)
        for size, (n, total) in sums.items():
            yield pa.RecordBatch.from_pydict({"size": [size] * size, "at": list(range(size)), "n": [n] * size, "total": total})

    kind = "long" if isinstance(vectors.schema[0].dataType.elementType, IntegralType) else "double"
    sums = vectors.mapInArrow(add, f"size long, at long, n long, total {kind}").groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    best = sums.orderBy(F.desc("n"), F.desc("size")).select("size").limit(1)
    rows = sums.join(best, "size").orderBy("at").collect()
    return (rows[0].n if rows else 0), np.array([r.total for r in rows])


def centre(rows: np.ndarray, count: int, totals: np.ndarray) -> np.ndarray:
    """Rows less their mean; whole numbers lose nothing to rounding before the fraction is taken off."""
    whole = totals // count
    return (rows - whole).astype(float) - (totals - whole * count) / count


def _triangle(blocks: Iterator[np.ndarray], size: int) -> pa.RecordBatch:
    """The blocks' rows reduced to a triangle with the same singular values and right vectors."""
    triangle = np.zeros((0, size))
    for rows in blocks:
        for start in range(0, len(rows), BLOCK):
            triangle = np.linalg.qr(np.vstack([triangle, rows[start:start + BLOCK]]), "r")
    return pa.RecordBatch.from_pydict({"rows": pa.array([triangle.ravel()], pa.list_(pa.float64()))})


def _all_triangle(vectors: DataFrame, count: int, totals: np.ndarray) -> np.ndarray:
    size = len(totals)

    def reduce(batches):
        yield _triangle((centre(rows, count, totals) for rows in _matrices(batches, size)), size)

    def merge(batches):
        yield _triangle((np.reshape(t, (-1, size)) for b in batches for t in b.column(0).to_numpy(zero_copy_only=False)), size)

    parts = stored(vectors.mapInArrow(reduce, "rows array<double>"))
    while (left := parts.count()) > FAN:
        parts = stored(parts.repartition(math.ceil(left / FAN)).mapInArrow(merge, "rows array<double>"))
    stacked = np.vstack([np.zeros((size, size))] + [np.reshape(r.rows, (-1, size)) for r in parts.collect()])
    return np.linalg.qr(stacked, "r")


# ---------------------------------------------------------------- singular values and vectors of the triangle

def _reflect(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis (zero if it is one)."""
    v = x.copy()
    if len(v) and np.any(v[1:]):
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        return v / np.linalg.norm(v)
    return np.zeros_like(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right rotation of a square matrix: it is Q B Vt for an orthogonal Q."""
    a, right = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a)):
        v = _reflect(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = _reflect(a[k, k + 1:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential qd transform with a shift; None if the shift exceeds the smallest value."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 1.0
        new_e[i], d = e[i] * ratio, d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a matrix of two diagonals, largest first."""
    q, e = diagonal ** 2, upper ** 2
    found = []
    parts = [(q, e, 0.0)]
    while parts:
        q, e, passed = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS * EPS * (passed + q[1:]))
            if len(small):
                cut = int(small[-1]) + 1
                parts.append((q[:cut], e[:cut - 1], passed))
                q, e = q[cut:], e[cut:]
                continue
            # The smaller eigenvalue of the last two rows is close to the smallest value of all.
            a, b, c = q[-2], q[-1] + e[-1], math.sqrt(q[-2] * e[-1])
            guess = max(0.0, (a + b) / 2 - math.hypot((a - b) / 2, c))
            for shift in (guess, guess / 2, guess / 16, 0.0):
                if step := _qd_step(q, e, shift):
                    (q, e), passed = step, passed + shift
                    break
        found.append(passed + q[0])
    return np.sort(np.array(found))[::-1]


def _twisted(d: np.ndarray, l: np.ndarray, value: float) -> Callable[[np.ndarray | None], np.ndarray]:
    """A solver for ``L D Lt - value``, factored from both ends to the row where the rest is smallest.

    Called without a right side, it takes the unit vector of that row, which gives the
    eigenvector of a well-separated value in one step.
    """
    n, tiny = len(d), EPS * EPS * max(d.max(), EPS)
    sound = lambda x: x if abs(x) > tiny else tiny
    down, lower, s = np.empty(n), np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        down[i] = sound(s[i] + d[i])
        lower[i] = d[i] * l[i] / down[i]
        s[i + 1] = lower[i] * l[i] * s[i] - value
    up, higher, p = np.empty(n), np.empty(n), np.empty(n)
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        up[i + 1] = sound(d[i] * l[i] ** 2 + p[i + 1])
        higher[i] = l[i] * d[i] / up[i + 1]
        p[i] = p[i + 1] * d[i] / up[i + 1] - value
    rest = s + p + value
    k = int(np.argmin(np.abs(rest)))

    def solve(right: np.ndarray | None = None) -> np.ndarray:
        x = np.zeros(n)
        if right is not None:
            y = right.copy()
            for i in range(1, k + 1):
                y[i] -= lower[i - 1] * y[i - 1]
            for i in range(n - 2, k - 1, -1):
                y[i] -= higher[i] * y[i + 1]
            x[:k], x[k + 1:] = y[:k] / down[:k], y[k + 1:] / up[k + 1:]
            x[k] = y[k] / sound(rest[k])
        else:
            x[k] = 1.0
        for i in range(k - 1, -1, -1):
            x[i] -= lower[i] * x[i + 1]
        for i in range(k, n - 1):
            x[i + 1] -= higher[i] * x[i]
        return x / np.linalg.norm(x)

    return solve


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, of a matrix of two diagonals for its first ``squares``, largest first."""
    floor = EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    sound = np.where(np.abs(diagonal) > floor, diagonal, floor)
    random, vectors, first = np.random.default_rng(5), np.zeros((len(diagonal), len(squares))), 0
    for j, value in enumerate(squares):
        if j and squares[j - 1] - value > CLOSE * squares[j - 1]:
            first = j
        solve = _twisted(sound ** 2, upper / sound[:-1], value)
        x = solve()
        crowd = vectors[:, first:j]
        if j > first or (j + 1 < len(squares) and value - squares[j + 1] <= CLOSE * value):
            x = random.standard_normal(len(diagonal))
            for _ in range(5):
                for _ in range(2):
                    x = x - crowd @ (crowd.T @ x)
                x = solve(x / np.linalg.norm(x))
            for _ in range(2):
                x = x - crowd @ (crowd.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    return vectors


# ---------------------------------------------------------------- operator

def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn the whitening of the vectors, the only column of ``vectors``.

    Unusable vectors (see :func:`usable`) must be left out before.  All others of the
    commonest length are used.  Directions without variance beyond rounding are left
    out, so there may be fewer than ``components``, none if all vectors are equal.
    Without any vector the result is None.
    """
    count, totals = _totals(vectors)
    if not count:
        return None
    diagonal, upper, rotation = bidiagonal(_all_triangle(vectors, count, totals))
    squares = squared_singular_values(diagonal, upper)
    total = float(squares.sum())
    kept = squares[:components]
    kept = kept[kept > total * len(squares) ** 2 * EPS]
    directions = rotation @ right_vectors(diagonal, upper, kept) if len(kept) else np.zeros((len(totals), 0))
    return Whitening(count, totals, directions, kept / count, total / count)


def whiten(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Replace the vectors in ``column`` by their components, an array of doubles; rows of another length go."""
    place = df.columns.index(column)
    project = model.directions / np.sqrt(model.variances)
    size = len(model.totals)

    def apply(batches):
        for batch in batches:
            for rows in _matrices([batch.select([column])], size):
                parts = centre(rows, model.count, model.totals) @ project
                ends = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
                yield batch.set_column(place, column, pa.ListArray.from_arrays(ends, parts.ravel()))

    schema = StructType([StructField(column, ArrayType(DoubleType())) if f.name == column else f for f in df.schema.fields])
    return df.where(F.size(column) == size).mapInArrow(apply, schema)


def identity_error(whitened: DataFrame) -> float:
    """Largest entry, sign aside, of the covariance of all whitened vectors (the only column) less the identity."""
    def multiply(batches):
        sums = 0
        for rows in _matrices(batches):
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            sums = sums + rows.T @ rows
        if np.ndim(sums):
            yield pa.RecordBatch.from_pydict({"at": np.arange(sums.size), "total": sums.ravel()})

    sums = np.array([r.total for r in whitened.mapInArrow(multiply, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()])
    sums = sums.reshape(math.isqrt(len(sums)), -1) / sums[0]
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
