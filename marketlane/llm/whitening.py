"""Whitening of vectors: a pivoted Cholesky factor of their centred scatter, rotated by one-sided Jacobi."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.llm.textbatch import SUMS, line_sums, matrix

#: Longest vectors that can be whitened: the driver holds a square matrix of this side.
MOST_DIMENSIONS = 4096
_EPSILON = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """How to centre, rotate and scale vectors.

    ``centre`` is split into a rounded part and the small rest, so that vectors far
    from zero keep all their digits. ``components`` has one unit column per
    component; ``variances`` fall.
    """

    rows: int
    sums: list
    centre: tuple[np.ndarray, np.ndarray]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        near, rest = self.centre
        return ((vectors - near) - rest) @ self.components / np.sqrt(self.variances)


def is_usable(vector: str) -> Column:
    """Whether an array column holds a vector: not null or empty, and every entry a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(F.col(vector).cast("array<double>"), finite), F.lit(False))


def _sums(vectors: DataFrame, column: str) -> tuple[int, list]:
    """Number of vectors of the most common length (the longer on a tie) and their sum in each dimension."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = defaultdict(int), defaultdict(int)
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                rows = matrix(batch.column(0).filter(pa.array(lengths == length)))
                counts[length] += len(rows)
                totals[length] = totals[length] + rows.sum(0)
        for length, total in totals.items():
            same = lambda value: np.full(length, value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (same(length), np.arange(length), same(counts[length]), total)], names=["length", "dimension", "n", "total"]
            )

    number = vectors.schema[column].dataType.elementType.simpleString()
    parts = vectors.select(column).mapInArrow(add_up, f"length long, dimension long, n long, total {number}")
    added = parts.groupBy("length", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rows = added.orderBy(F.desc("n"), F.desc("length"), "dimension").limit(MOST_DIMENSIONS + 1).collect()
    if not rows:
        return 0, []
    if rows[0]["length"] > MOST_DIMENSIONS:
        raise ValueError(f"vectors have {rows[0]['length']} entries; {MOST_DIMENSIONS} is the most")
    return rows[0]["n"], [row["total"] for row in rows if row["length"] == rows[0]["length"]]


def _scatter(vectors: DataFrame, column: str, length: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Centred scatter matrix of the prepared vectors, which should lie about zero; every task adds up its own rows first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = batch.column(0).filter(pa.array(batch.column(0).value_lengths().to_numpy() == length))
            if len(rows):
                ready = prepare(matrix(rows))
                ready = np.hstack([np.ones((len(ready), 1)), ready])  # the first row then holds count and sums
                total = ready.T @ ready + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["line", "sums"])

    total = line_sums(vectors.select(column).mapInArrow(products, SUMS))
    return total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) / total[0, 0]


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """L with ``L @ L.T`` equal to a symmetric matrix without negative eigenvalues, one column per independent dimension.

    The dimension with the most variance left comes first. Rows stay in the
    matrix's order, so L is triangular up to that choice.
    """
    size = len(scatter)
    left, open_rows = scatter.diagonal().copy(), np.ones(size, bool)
    factor, least = np.zeros((size, size)), size * _EPSILON * max(left.max(initial=0), 0)
    for k in range(size):
        pivot = int(np.argmax(np.where(open_rows, left, -1)))
        if left[pivot] <= least:
            return factor[:, :k]
        open_rows[pivot] = False
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[:, k] = np.where(open_rows, column, 0)
        factor[pivot, k] = np.sqrt(left[pivot])
        left -= factor[:, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """The columns rotated in pairs until all are at right angles; ``L @ L.T`` stays the same.

    A sweep meets every pair once, half of the columns with the other half at a time.
    """
    columns = factor.T.copy()
    ring = np.arange(len(columns) + len(columns) % 2)
    for _ in range(most_sweeps):
        worst = 0.0
        for _ in range(len(ring) - 1):
            one, other = ring[: len(ring) // 2], ring[len(ring) // 2 :][::-1]
            met = (one < len(columns)) & (other < len(columns))
            one, other = one[met], other[met]
            a, b = columns[one], columns[other]
            dot, aa, bb = (a * b).sum(1), (a * a).sum(1), (b * b).sum(1)
            worst = max(worst, float((np.abs(dot) / np.sqrt(aa * bb)).max(initial=0)))
            slope = (bb - aa) / np.where(dot == 0, 1, 2 * dot)
            tangent = np.where(dot == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[one], columns[other] = cosine * a - sine * b, sine * a + cosine * b
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if worst <= len(factor) * _EPSILON:
            break
    return columns.T


def fit(vectors: DataFrame, column: str, most: int | None = None) -> Whitening:
    """Learn the first ``most`` components (all, if None) from every usable vector of the array column.

    Null vectors and those that are empty or hold a null or non-finite entry
    take no part, nor do vectors of another length than most have. Repeated
    rows count each. Sums of whole numbers are exact. Directions without
    variance give no component; an empty table gives none at all.
    """
    vectors = vectors.filter(is_usable(column))
    n, sums = _sums(vectors, column)
    if not n:
        return Whitening(0, [], (np.zeros(0), np.zeros(0)), np.zeros((0, 0)), np.zeros(0), 0.0)
    near = np.rint(np.array([total / n for total in sums]))
    rest = np.array([float(total - n * int(c)) / n for total, c in zip(sums, near, strict=True)])
    scatter = _scatter(vectors, column, len(sums), lambda x: (x - near) - rest)
    turned = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(turned, axis=0)
    order = np.argsort(-norms, kind="stable")[:most]
    return Whitening(n, sums, (near, rest), turned[:, order] / norms[order], norms[order] ** 2 / n, float(scatter.trace()) / n)


def whiten(vectors: DataFrame, column: str, model: Whitening, keep: Sequence[str], name: str = "whitened") -> DataFrame:
    """The columns ``keep`` and, under ``name``, each vector's components with mean 0 and variance 1.

    Rows that ``fit`` would not learn from get null. Other columns are ignored.
    """
    keep, length = list(keep), len(model.sums)
    rows = vectors.select(*keep, F.when(is_usable(column), F.col(column)).alias("_vector"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(len(keep))
            known = (given.value_lengths().fill_null(0).to_numpy() == length) & (length > 0)
            values = model.apply(matrix(given.filter(pa.array(known)))) if known.any() else np.zeros((0, 0))
            found = iter(values)
            out = pa.array([next(found) if k else None for k in known], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], out], names=[*keep, name])

    schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(apply, f"{schema}, `{name}` array<double>")


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity: the largest absolute difference."""
    if not model.variances.size:
        return 0.0
    covariance = _scatter(vectors.filter(is_usable(column)), column, len(model.sums), model.apply) / model.rows
    return float(np.abs(covariance - np.eye(len(covariance))).max())
