"""Whitening of embeddings: rotated, scaled coordinates without correlation.

Vectors are first cut to whole steps, so that everything summed over them is exact and doesn't depend
on how rows are spread over tasks. The scatter of the distinct vectors is factored by Cholesky with
pivoting, and one-sided Jacobi rotations make the columns of the triangular factor orthogonal. Their
squared lengths are then the eigenvalues of the covariance and their directions the components. The
covariance is never squared or inverted, so small eigenvalues stay accurate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import materialise

STEPS = 256


def steps_of(vector: str, steps: int = STEPS) -> Column:
    """The entries of a vector in whole steps (rounded down); NULL if the vector is NULL or an entry
    is NULL or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a column as rows; shorter ones end in zeros."""
    values, lengths = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if (lengths == size).all():
        return values.reshape(len(column), size)
    rows = np.zeros((len(column), size), np.int64)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def _exact(rows: np.ndarray) -> np.ndarray:
    """The rows in a type in which sums of their products don't overflow."""
    top = max(1, int(np.abs(rows.astype(float)).max(initial=0)))
    return rows if top * top * rows.size < 1 << 62 else rows.astype(object)


def _entries(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))],
                                      ["place", "value"])


def _summed(fit: DataFrame, run, count: int) -> list[int]:
    """Entry by entry the exact sum of the arrays that ``run`` makes of each task's rows."""
    sums = fit.mapInArrow(run, "place long, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value")).collect()
    found = [0] * count
    for row in sums:
        found[row.place] = int(row.value)
    return found


def _totals(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, object)
        for batch in batches:
            total[:size] += _exact(_matrix(batch.column("steps"), size)).sum(axis=0)
            total[size] += batch.num_rows
        yield _entries(total)
    return run


def _scatter(centre: list[int]):
    size = len(centre)
    upper = np.triu_indices(size)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(upper[0]), object)
        for batch in batches:
            rows = _matrix(batch.column("steps"), size)
            rows = rows - np.array(centre) if np.abs(rows.astype(float)).max(initial=0) < 1 << 60 else rows.astype(object) - np.array(centre, object)
            rows = _exact(rows)
            # Products of doubles are exact, and much faster, while no sum reaches 2 ** 53.
            small = rows.dtype != object and int(np.abs(rows).max(initial=0)) ** 2 * len(rows) < 1 << 53
            own = (rows.T.astype(float) @ rows.astype(float)).astype(np.int64) if small else rows.T @ rows
            total += own[upper]
        yield _entries(total)
    return run


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T`` equal to a symmetric matrix without negative eigenvalues. It has
    a column per independent direction and is triangular but for the order of its rows."""
    rest, size = np.diag(matrix).copy(), len(matrix)
    factor = np.zeros((size, size))
    left = np.ones(size, bool)
    least = rest.max(initial=0) * size * np.finfo(float).eps
    for k in range(size):
        pivot = int(np.argmax(np.where(left, rest, -1)))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = np.where(left, matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k], 0)
        factor[:, k] = column / np.sqrt(column[pivot])
        left[pivot] = False
        rest -= factor[:, k] ** 2
    return factor


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(squared lengths, directions) of the columns of ``factor``, longest first, after rotating pairs of
    columns until all are orthogonal. In each round every column is in one pair."""
    columns = factor.T.copy()
    count = len(columns)
    ring = np.arange(count + count % 2)
    for _ in range(60):
        turned = False
        for _ in range(max(1, len(ring) - 1)):
            half = len(ring) // 2
            i, j = ring[:half], ring[half:][::-1]
            inside = (i < count) & (j < count)
            i, j = i[inside], j[inside]
            a, b = columns[i], columns[j]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            turn = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                i, j, a, b, aa, bb, ab = (x[turn] for x in (i, j, a, b, aa, bb, ab))
                zeta = (bb - aa) / (2 * ab)
                tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                columns[i] = cosine[:, None] * a - sine[:, None] * b
                columns[j] = sine[:, None] * a + cosine[:, None] * b
            ring[1:] = np.roll(ring[1:], 1)
        if not turned:
            break
    squares = (columns ** 2).sum(axis=1)
    order = np.argsort(-squares, kind="stable")
    directions = (columns / np.sqrt(squares)[:, None])[order]
    # The largest entry of a component is positive.
    largest = directions[np.arange(count), np.abs(directions).argmax(axis=1)] if count else np.ones(0)
    return squares[order], directions * np.sign(largest)[:, None]


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted on.

    ``rows``: distinct vectors; ``sums``: their sums per dimension, in steps; ``variances`` and
    ``components``: the largest eigenvalues of the covariance and their unit eigenvectors; ``trace``: the
    sum of all eigenvalues; ``identity_error``: how far the covariance of the whitened vectors is from
    the identity at most.
    """

    rows: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """The whitened coordinates of vectors in steps."""
        return self.deviations(steps).astype(float) / self.rows @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """``rows`` times the vectors less the mean, exactly."""
        far = max(float(np.abs(steps.astype(float)).max(initial=0)) * self.rows, *map(abs, self.sums), 1)
        kind = np.int64 if far < 1 << 61 else object
        return self.rows * steps.astype(kind) - np.array(self.sums, kind)


def _whitened_sums(model: Whitening):
    """Sums of the whitened coordinates and of their products."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.variances) + 1, len(model.variances)))
        for batch in batches:
            found = model.apply(_matrix(batch.column("steps"), len(model.sums)))
            total += np.concatenate([found.sum(axis=0)[None], found.T @ found])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])
    return run


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 4, steps: int = STEPS) -> Whitening | None:
    """Fit a whitening on the distinct vectors of a column; None if there is no usable vector.

    Vectors that are NULL or hold a NULL or an entry that isn't finite are left out. Where lengths
    differ, the shorter vectors count as ending in zeros. The result has fewer components if the
    vectors vary in fewer directions, and none if all are equal.
    """
    distinct = materialise(vectors.select(steps_of(vector, steps).alias("steps")).where("steps is not null").distinct(), "steps")
    size = distinct.agg(F.max(F.size("steps"))).first()[0]
    if size is None:
        return None
    *sums, rows = _summed(distinct, _totals(size), size + 1)
    # Products are summed around the nearest whole means; what these are off is put right exactly.
    centre = [(2 * s + rows) // (2 * rows) for s in sums]
    off = [s - rows * c for s, c in zip(sums, centre)]
    found = _summed(distinct, _scatter(centre), size * (size + 1) // 2)
    covariance = np.zeros((size, size))
    for i, j, products in zip(*np.triu_indices(size), found):
        covariance[i, j] = covariance[j, i] = (rows * products - off[i] * off[j]) / (rows * rows)
    variances, directions = jacobi(pivoted_cholesky(covariance))
    model = Whitening(rows, sums, variances[:components], directions[:components], float(np.trace(covariance)))
    count = len(model.variances)
    if count:
        table = np.zeros(count * (count + 1))
        for row in distinct.mapInArrow(_whitened_sums(model), "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            table[row.place] = row.value / rows
        mean, products = table[:count], table[count:].reshape(count, count)
        model.identity_error = float(np.abs(products - np.outer(mean, mean) - np.eye(count)).max())
    return model


def _apply(model: Whitening):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1 << 12):
                rows = batch.slice(start, 1 << 12)
                steps = _matrix(rows.column("steps"), len(model.sums))
                off = _exact(model.deviations(steps))
                squares = [d if d < 1 << 63 else None for d in (off * off).sum(axis=1).tolist()]
                found = model.apply(steps)
                cuts = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), pa.array(squares, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), pa.array(found.ravel()))],
                    ["vec_id", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding", steps: int = STEPS) -> DataFrame:
    """Whiten the vectors of a column (beside ``vec_id``).

    Returns ``vec_id``, ``deviation``: the squared distance, in steps, from the mean times the square of
    ``model.rows`` (NULL beyond 64 bits), and ``whitened``: a coordinate per component. Vectors that
    can't be fitted are left out; repeated rows each get their row; other columns are ignored.
    """
    schema = "vec_id long, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = vectors.select("vec_id", steps_of(vector, steps).alias("steps")).where("steps is not null")
    return usable.mapInArrow(_apply(model), schema)
