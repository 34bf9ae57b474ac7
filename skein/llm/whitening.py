"""Whitening of embeddings by slicing the spectrum of their covariance.

The covariance comes from two passes over all vectors: one for the mean, one for the
products of centred entries, summed in every task and then row by row of the matrix.
Only that matrix reaches the Spark driver, so its size depends on the dimension alone.

Its leading eigenvalues are told apart by counting: the signs of the pivots of an LDLᵀ
factorisation of the covariance, shifted by s, say how many eigenvalues exceed s.
Halving intervals by these counts isolates the k-th eigenvalue, Rayleigh quotient
iteration then converges to it cubically, and two more counts prove that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

#: Rows multiplied at once within a task.
BLOCK_ROWS = 8192


class Whitening(NamedTuple):
    """A fitted transformation.  The mean is ``whole + part``, which keeps small
    deviations from a large mean exact."""

    n: int
    sums: np.ndarray
    whole: np.ndarray
    part: np.ndarray
    values: np.ndarray  # leading eigenvalues, falling
    axes: np.ndarray  # their unit eigenvectors as columns
    trace: float


class Spectrum:
    """Counts of the eigenvalues of a symmetric matrix on either side of a number."""

    def __init__(self, matrix: np.ndarray):
        # Reflections turn the matrix into one with three diagonals and the same
        # eigenvalues, for which a factorisation takes one step a row.
        a = matrix.copy()
        for k in range(len(a) - 2):
            v = a[k + 1:, k].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            length = np.linalg.norm(v)
            if length > 0:
                v /= length
                a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
                a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        self.diagonal, self.squares = np.diag(a).copy(), np.r_[0.0, np.diag(a, 1) ** 2]
        self.least = np.finfo(float).eps * max(np.abs(matrix).max(), np.finfo(float).tiny)

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """How many eigenvalues exceed each of ``shifts``: the positive pivots of LDLᵀ."""
        count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
        for a, square in zip(self.diagonal, self.squares):
            pivot = a - shifts - square / pivot
            pivot = np.where(np.abs(pivot) < self.least, -self.least, pivot)
            count += pivot > 0
        return count


def _rayleigh(matrix: np.ndarray, value: float, found: np.ndarray, vector: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair near ``value`` whose vector is orthogonal to the columns of ``found``."""
    scale, shift = np.abs(matrix).max(), value
    for step in range(12):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += 4 * np.finfo(float).eps * scale
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - value * vector) <= 4 * np.finfo(float).eps * scale * len(matrix) ** 0.5:
            break
        if step:  # the first two steps keep the shift, to stay near the eigenvalue asked for
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    Eigenvalues that are zero to working precision are left out."""
    d, spectrum = len(matrix), Spectrum(matrix)
    reach = np.abs(matrix).sum(1).max()
    close = 8 * d * np.finfo(float).eps * reach
    rank = np.arange(1, min(k, d) + 1)
    low, high = np.full(len(rank), -reach - close), np.full(len(rank), reach + close)

    def halve(low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = (low + high) / 2
        over = spectrum.above(middle) >= rank
        return np.where(over, middle, low), np.where(over, high, middle)

    # Until each interval holds one eigenvalue, or several that hardly differ.
    while np.any((high - low > close) & (spectrum.above(low) - spectrum.above(high) > 1)):
        low, high = halve(low, high, rank)
    values, axes = [], np.empty((d, 0))
    start = np.random.default_rng(1).normal(size=(d, len(rank)))
    for i in range(len(rank)):
        while True:
            value, vector = _rayleigh(matrix, (low[i] + high[i]) / 2, axes, start[:, i])
            over, under = spectrum.above(np.array([value - close, value + close]))
            if under < rank[i] <= over:
                break
            if high[i] - low[i] <= close / 4:
                raise ArithmeticError(f"eigenvalue {rank[i]} was not found")
            low[i:i + 1], high[i:i + 1] = halve(low[i:i + 1], high[i:i + 1], rank[i:i + 1])
        if value <= close:
            break
        values.append(value)
        axes = np.column_stack([axes, vector])
    return np.array(values), axes


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _totals(vectors: DataFrame, column: str, whole: np.ndarray, part: np.ndarray, products: bool) -> np.ndarray:
    """Sums over all vectors, less ``whole + part``: of 1 and the entries in row 0, and of
    the products of entry i with all entries in row i + 1."""
    width = len(whole)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + width * products, 1 + width))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                x = _matrix(batch.column(0).slice(at, BLOCK_ROWS)) - whole - part
                total[0] += len(x), *x.sum(0)
                if products:
                    total[1:, 1:] += x.T @ x
        if total[0, 0]:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "sums": list(total)})

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), _matrix(batch.column(1))):
                rows[i] = rows.get(i, 0) + row
        yield pa.RecordBatch.from_pydict({"i": pa.array(list(rows), pa.int32()),
                                          "sums": pa.array(list(rows.values()), pa.list_(pa.float64()))})

    schema = "i int, sums array<double>"
    total = np.zeros((1 + width * products, 1 + width))
    for row in vectors.select(column).mapInArrow(within, schema).repartition("i").mapInArrow(across, schema).collect():
        total[row["i"]] = row["sums"]
    return total


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(rows, sums, mean in two parts, covariance) of the vectors in ``column``, which all have
    the same length and finite entries; the divisor is the number of rows."""
    size = vectors.select(F.size(column)).first()
    if size is None:
        return 0, *np.zeros((3, 0)), np.zeros((0, 0))
    zero = np.zeros(size[0])
    n, *sums = _totals(vectors, column, zero, zero, False)[0]
    sums = np.array(sums)
    whole = np.rint(sums / n)
    part = (sums - n * whole) / n
    total = _totals(vectors, column, whole, part, True)
    rest = total[0, 1:] / n  # what rounding left of the mean
    return int(n), sums, whole, part, total[1:, 1:] / n - np.outer(rest, rest)


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows that can be whitened: those whose vector is neither null nor empty, holds only
    finite numbers, and has the length that most vectors have (the smaller one in a tie)."""
    x = F.col(column)
    good = vectors.filter(F.size(x) > 0).filter(F.forall(x, lambda v: F.abs(v.cast("double")) < float("inf")))
    size = good.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good if size is None else good.filter(F.size(x) == size["size"])


def fit_whitening(vectors: DataFrame, components: int = 32, column: str = "embedding") -> Whitening:
    """The transformation that gives ``vectors`` uncorrelated components of variance 1.

    ``vectors`` are those that ``usable_vectors`` leaves; repeated rows count each time.
    There are fewer components than asked for where the vectors vary in fewer directions,
    and none without vectors."""
    n, sums, whole, part, matrix = covariance(vectors, column)
    values, axes = leading_eigenpairs(matrix, components) if n and np.any(matrix) else (np.empty(0), np.empty((len(sums), 0)))
    return Whitening(n, sums, whole, part, values, axes, float(np.trace(matrix)))


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with the column ``whitened``: their components in falling order of variance.

    A column of that name in the input is replaced; all others are kept as they are."""
    turn = fitted.axes / np.sqrt(fitted.values)
    vectors = vectors.drop("whitened")
    at, names = vectors.columns.index(column), [*vectors.columns, "whitened"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = (_matrix(batch.column(at)) - fitted.whole - fitted.part) @ turn
                offsets = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, x.ravel())],
                                                 names=names)

    return vectors.mapInArrow(run, T.StructType([*vectors.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest difference between the covariance of whitened vectors and the identity."""
    matrix = covariance(whitened, column)[-1]
    return float(np.abs(matrix - np.eye(len(matrix))).max(initial=0.0))
