"""Whitening of vectors: directions in which they don't correlate, each scaled to a variance of 1.

The rows, less their mean, are reduced to one triangular matrix with the same covariance by QR
decompositions of blocks, first in every task, then of the tasks' triangles. What is left has as many
rows as a vector has numbers, whatever the table's size, and is solved in the driver: reflections make
it bidiagonal, shifted quotient-difference steps give its singular values, small ones as exactly as
large ones, and a factorisation twisted at each vector's largest entry gives the directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tablesync.llm.workers import ship_package

EPS = float(np.finfo(float).eps)
#: Rows decomposed at once.
BLOCK_ROWS = 2048
#: Triangles of tasks are first reduced to this many, side by side, then to one.
MERGES = 64


# ---------------------------------------------------------------- singular values and directions of a small matrix


def reflection(x: np.ndarray) -> tuple[np.ndarray, float]:
    """``v`` and ``b`` so that ``x - b * v * (v @ x)`` is zero behind its first entry."""
    v = x.copy()
    norm = np.linalg.norm(x)
    if norm == 0:
        return v, 0.0
    v[0] += norm if x[0] >= 0 else -norm
    return v, 2.0 / float(v @ v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, float]]]:
    """Diagonal and upper neighbours of a bidiagonal matrix with the singular values of the square ``matrix``.

    The reflections turn its right singular vectors into those of ``matrix``, see ``turn_back``.
    """
    a, turns = matrix.copy(), []
    for k in range(len(a)):
        v, b = reflection(a[k:, k])
        a[k:, k:] -= b * np.outer(v, v @ a[k:, k:])
        if k < len(a) - 2:
            v, b = reflection(a[k, k + 1 :])
            a[k:, k + 1 :] -= b * np.outer(a[k:, k + 1 :] @ v, v)
            turns.append((v, b))
    return a.diagonal().copy(), a.diagonal(1).copy(), turns


def turn_back(vectors: np.ndarray, turns: list[tuple[np.ndarray, float]]) -> np.ndarray:
    for k, (v, b) in reversed(list(enumerate(turns, start=1))):
        vectors[k:] -= b * np.outer(v, v @ vectors[k:])
    return vectors


def safe_shift(q: list[float], e: list[float]) -> float:
    """A number just below the smallest eigenvalue, never above it (Laguerre's bound).

    It takes the sums of the inverse eigenvalues and of their squares, found without subtractions.
    """
    n = len(q)
    if min(q) <= 0:
        return 0.0
    above = [0.0]
    for i in range(n - 1):
        above.append(e[i] / q[i] * (1 + above[i]))
    inverse = first = second = 0.0
    for i in reversed(range(n)):
        inverse = (1 + (e[i] * inverse if i < n - 1 else 0.0)) / q[i]
        first += inverse
        second += inverse * inverse * (1 + 2 * above[i])
    bound = n / (first + max((n - 1) * (n * second - first * first), 0.0) ** 0.5)
    return bound * (1 - 16 * n * EPS)


def shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One quotient-difference step; None if ``shift`` was above the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i]
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_values(q: list[float], e: list[float]) -> list[float]:
    """Squared singular values of a bidiagonal matrix with squares ``q`` on and ``e`` beside its diagonal, highest first."""
    found, parts = [], [(q, e, 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        if len(q) == 1:
            found.append(q[0] + shifted)
            continue
        cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS * EPS * (shifted + min(q[i], q[i + 1]))), None)
        if cut is not None:
            parts += [(q[: cut + 1], e[:cut], shifted), (q[cut + 1 :], e[cut + 1 :], shifted)]
            continue
        shift = safe_shift(q, e)
        while (step := shifted_step(q, e, shift)) is None:
            shift = shift * 0.99 if shift > EPS * shifted else 0.0
        parts.append((*step, shifted + shift))
    return sorted(found, reverse=True)


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """Right singular vector of the bidiagonal matrix (``a`` on, ``b`` beside the diagonal) for a squared singular value.

    The matrix less ``value`` is factorised from both ends; they meet where the remainder is least.
    """
    n = len(a)
    tiny = EPS * EPS * value
    down, up = np.zeros(n), np.zeros(n)
    lower, upper = np.zeros(n), np.zeros(n)
    down[0] = -value
    for i in range(n - 1):
        pivot = a[i] * a[i] + down[i] or tiny
        lower[i] = a[i] * b[i] / pivot
        down[i + 1] = lower[i] * b[i] / a[i] * down[i] - value
    up[-1] = a[-1] * a[-1] - value
    for i in reversed(range(n - 1)):
        pivot = b[i] * b[i] + up[i + 1] or tiny
        upper[i] = a[i] * b[i] / pivot
        up[i] = up[i + 1] * a[i] * a[i] / pivot - value
    twist = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in reversed(range(twist)):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -upper[i] * z[i]
    return z / np.linalg.norm(z)


def set_apart(z: np.ndarray, others: list[np.ndarray], a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """A vector for ``value`` at right angles to ``others``, those of (nearly) the same value."""
    square = np.diag(a * a) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
    square[range(1, len(a)), range(1, len(a))] += b * b
    random = np.random.default_rng(len(others))
    for attempt in range(6):
        for _ in range(2):
            for other in others:
                z = z - (other @ z) * other
        if np.linalg.norm(z) > 0.5:
            break
        # Too much lay along the others: solve from a random start for what is left.
        start = random.standard_normal(len(a)) if attempt % 2 == 0 else z / np.linalg.norm(z)
        for other in others:
            start = start - (other @ start) * other
        z = np.linalg.solve(square - value * (1 + 4 * EPS * (attempt + 1)) * np.eye(len(a)), start)
        z /= np.linalg.norm(z)
    return z / np.linalg.norm(z)


def singular_directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of a square matrix, highest first, and the right singular vectors as columns.

    Values that can't be told from zero are left out.
    """
    scale = float(np.abs(matrix).max(initial=0.0))
    if scale == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    a, b, turns = bidiagonalise(matrix / scale)
    least = EPS * len(a) * float(np.abs(a).max() + np.abs(b).max(initial=0.0))
    a = np.where(np.abs(a) < least / 16, least / 16, a)
    # Where a neighbour is negligible, the matrix falls into parts with vectors of their own.
    cuts = np.flatnonzero(np.abs(b) <= EPS * np.minimum(np.abs(a[:-1]), np.abs(a[1:]))) + 1
    found: list[tuple[float, np.ndarray]] = []
    for start, end in zip([0, *cuts], [*cuts, len(a)], strict=True):
        part, beside = a[start:end], b[start : end - 1]
        near: list[np.ndarray] = []
        last = np.inf
        for value in squared_values((part * part).tolist(), (beside * beside).tolist()):
            if value <= least * least:
                continue
            z = twisted_vector(part, beside, value)
            near = near if last - value < 1e-6 * value else []
            z = set_apart(z, near, part, beside, value) if near else z
            near.append(z)
            last = value
            whole = np.zeros(len(a))
            whole[start:end] = z
            found.append((value, whole))
    found.sort(key=lambda pair: -pair[0])
    vectors = np.array([z for _, z in found]).reshape(-1, len(a)).T
    return scale * np.sqrt([value for value, _ in found]), turn_back(vectors, turns)


# ---------------------------------------------------------------- tables of vectors


def triangle(blocks: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Triangular matrix with the same products of columns as all ``blocks`` below each other."""
    held = np.zeros((0, size))
    for block in blocks:
        held = np.linalg.qr(np.concatenate([held, block]), mode="r")
    return held


def matrices(lists: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Blocks of an Arrow array of equally long lists, as matrices of doubles."""
    for start in range(0, len(lists), BLOCK_ROWS):
        flat = lists.slice(start, BLOCK_ROWS).flatten().cast(pa.float64(), safe=False)
        yield flat.to_numpy(zero_copy_only=False).reshape(-1, size)


@dataclass(frozen=True)
class Whitening:
    """Fitted to ``n`` vectors: the ``sums`` of their columns, directions as columns, and each one's variance and share of all."""

    n: int
    sums: list[int | float]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vector: str | Column) -> Column:
        """The whitened vector, one number per direction; NULL for vectors that could not have been fitted."""
        size, mean = len(self.sums), np.array([s / self.n for s in self.sums]) if self.n else np.zeros(0)
        scaled = self.directions / np.sqrt(self.variances)

        @F.arrow_udf(ArrayType(DoubleType()))
        def project(vectors: pa.Array) -> pa.Array:
            known = vectors.drop_null()
            found = [np.zeros((0, scaled.shape[1]))] + [(rows - mean) @ scaled for rows in matrices(known, size)]
            ends = np.concatenate([[0], np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))]) * scaled.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).ravel()))
            return pc.if_else(vectors.is_valid(), lists, None)

        vector = F.col(vector) if isinstance(vector, str) else vector
        return F.when(is_usable(vector, size), project(F.when(is_usable(vector, size), vector)))


def is_usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` numbers, all finite."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))

    return (F.size(vector) == size) & F.forall(vector, finite)


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = 32) -> Whitening:
    """Fit up to ``components`` directions, by falling variance, to all usable vectors of the table.

    Vectors that are NULL, hold NULL or numbers that aren't finite, or have another length than most,
    take no part. There are fewer directions if the vectors vary in fewer, and none for an empty table
    or equal vectors. Variances are taken over all rows (divisor ``n``). Repeated rows count each time.
    """
    ship_package(vectors.sparkSession)
    vector = vectors[f"`{vector_col}`"]
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    usable = vectors.where(is_usable(vector, size)).select(vector.alias("vector"))
    columns = usable.select(F.posexplode("vector")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum")).collect()
    if not columns:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, sums = columns[0]["n"], [row["sum"] for row in sorted(columns, key=lambda row: row["pos"])]
    mean = np.array([s / n for s in sums])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block - mean for batch in batches for block in matrices(batch.column(0), size))
        yield pa.RecordBatch.from_pydict({"rows": [triangle(blocks, size).tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (np.frombuffer(rows.as_py()).reshape(-1, size) for batch in batches for rows in batch.column(0))
        yield pa.RecordBatch.from_pydict({"rows": [triangle(blocks, size).tobytes()]})

    reduced = usable.mapInArrow(reduce_rows, "rows binary").repartition(MERGES).mapInArrow(merge, "rows binary")
    left = np.frombuffer(reduced.repartition(1).mapInArrow(merge, "rows binary").first()["rows"]).reshape(-1, size)
    square = np.zeros((size, size))
    square[: len(left)] = left
    values, directions = singular_directions(square)
    variances = values * values / n
    total = float((square * square).sum()) / n
    return Whitening(n, sums, directions[:, :components], variances[:components], variances[:components] / total if total else variances)


def largest_deviation(whitened: DataFrame, column: str = "whitened") -> float | None:
    """Largest entry, by size, of the whitened vectors' covariance less the identity; NULL vectors are left out."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in (b for b in batches if len(b)):
            for rows in matrices(batch.column(0), len(batch.column(0)[0])):
                rows = np.column_stack([np.ones(len(rows)), rows])
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    ship_package(whitened.sparkSession)
    sums = whitened.where(F.size(column) > 0).select(column).mapInArrow(add_up, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    entries = np.array([row["value"] for row in sums.orderBy("at").collect()])
    if len(entries) < 4:
        return None
    products = entries.reshape(int(len(entries) ** 0.5), -1)
    means = products[0, 1:] / products[0, 0]
    covariance = products[1:, 1:] / products[0, 0] - np.outer(means, means)
    return float(np.abs(covariance - np.eye(len(means))).max())
