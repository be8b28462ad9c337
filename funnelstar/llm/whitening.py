"""Whiten integer vectors along their principal axes, found by Chebyshev-filtered subspace iteration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRIES = 2_000_000  # entries of vectors that a task holds as doubles at once
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Axes:
    """Mean and principal axes of ``n`` vectors. The mean is ``base`` plus ``rest / n``, both exact integers."""

    n: int
    base: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of ``(n * x - sum)²`` for each vector; None where it is no long."""
        y = x - self.base
        largest = self.n * (int(np.abs(y).max(initial=0)) + 1)
        if largest * largest * max(1, x.shape[1]) >= 1 << 63:
            y = y.astype(object)  # integers of any size
        sums = ((y * self.n - self.rest) ** 2).sum(axis=1)
        return [int(s) if s < 1 << 63 else None for s in sums]


def _matrices(batch: pa.RecordBatch, at: int, size: int):
    """Parts of a batch with their vectors as rows of a matrix."""
    step = max(1, ENTRIES // max(1, size))
    for low in range(0, batch.num_rows, step):
        part = batch.slice(low, step)
        yield part, part.column(at).flatten().to_numpy().reshape(part.num_rows, size)


def _summed(vectors: DataFrame, size: int, compute: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum over all vectors of the ``size`` x ``width`` matrices that ``compute`` makes from parts of them.

    Tasks send a matrix each; Spark adds them by row, and the driver gets one.
    """
    names = [f"c{i}" for i in range(width)]

    def add(batches):
        total = np.zeros((size, width), np.int64 if kind == "long" else float)
        for batch in batches:
            for _, x in _matrices(batch, 0, size):
                total += compute(x)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, total.T)], names=["i", *names])

    parts = vectors.mapInArrow(add, ", ".join(["i long", *(f"{name} {kind}" for name in names)]))
    rows = parts.groupBy("i").agg(*[F.sum(name) for name in names]).collect()
    return np.array([row[1:] for row in sorted(rows)]).reshape(size, width)


def _least(times: Callable[[np.ndarray], np.ndarray], size: int, steps: int) -> float:
    """About the least eigenvalue, by some Lanczos steps."""
    basis = [np.random.default_rng(1).standard_normal(size)]
    basis[0] /= np.linalg.norm(basis[0])
    inner, outer = [], []
    for _ in range(steps):
        image = times(basis[-1][:, None])[:, 0]
        inner.append(image @ basis[-1])
        for _ in range(2):
            image = image - np.array(basis).T @ (np.array(basis) @ image)
        outer.append(float(np.linalg.norm(image)))
        if outer[-1] <= 1e-9 * abs(inner[0]):
            break
        basis.append(image / outer[-1])
    values, turned = np.linalg.eigh(np.diag(inner) + np.diag(outer[:-1], 1) + np.diag(outer[:-1], -1))
    return max(0.0, values[0] - outer[-1] * abs(turned[-1, 0]))


def leading_axes(
    times: Callable[[np.ndarray], np.ndarray], size: int, count: int, degree: int = 8, tolerance: float = 1e-12
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    ``times`` multiplies the matrix, which is never built, by a few columns. Each round takes the columns
    through a Chebyshev polynomial that stays small between the least eigenvalue and the least one of the
    present subspace and grows fast above. QR and Rayleigh-Ritz then give the best eigenvectors within. Those
    whose residual is below ``tolerance`` times the largest eigenvalue are certified and taken out.
    """
    count = min(count, size)
    width = min(size, count + max(8, count // 2))
    least = _least(times, size, 6) if width < size else 0.0
    done, values = np.zeros((size, 0)), np.zeros(0)
    block = np.random.default_rng(0).standard_normal((size, width))

    def apart(columns: np.ndarray) -> np.ndarray:
        return columns - done @ (done.T @ columns)

    for _ in range(100):
        block = np.linalg.qr(apart(apart(block)))[0]
        image = apart(times(block))
        inside = block.T @ image
        ritz, turn = np.linalg.eigh((inside + inside.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        largest = max([*values[:1], ritz[0]])
        open_ = np.flatnonzero(np.linalg.norm(image - block * ritz, axis=0) > tolerance * largest)
        certified = min(open_[0] if len(open_) else len(ritz), count - len(values))
        done, values = np.hstack([done, block[:, :certified]]), np.append(values, ritz[:certified])
        if len(values) == count:
            return values, done
        block, image, ritz = block[:, certified:], image[:, certified:], ritz[certified:]
        low = min(least, 0.9 * ritz[-1])
        middle, half = (ritz[-1] + low) / 2, (ritz[-1] - low) / 2
        growth = np.arccosh(max(1.0, (ritz[0] - middle) / half))  # a column must not drown in the largest one
        before, block = block, (image - middle * block) / half
        for _ in range(min(degree, int(20 / max(growth, 1e-9))) - 1):
            before, block = block, 2 * (apart(times(block)) - middle * block) / half - before
        block = block / np.linalg.norm(block, axis=0)
    raise RuntimeError("the principal axes could not be certified")


def fit_axes(vectors: DataFrame, size: int, count: int) -> Axes:
    """Principal axes of the only column of ``vectors``, arrays of ``size`` longs without nulls."""
    n = vectors.count()
    sums = _summed(vectors, size, lambda x: x.sum(axis=0)[:, None], 1, "long")[:, 0]
    base = (sums + n // 2) // max(1, n)
    mean = Axes(n, base, sums - n * base, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    if not n * size:
        return mean
    total = float(_summed(vectors, size, lambda x: (mean.centred(x) ** 2).sum(axis=0)[:, None], 1, "double").sum()) / n

    def times(columns: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            y = mean.centred(x)
            return y.T @ (y @ columns)

        return _summed(vectors, size, product, columns.shape[1], "double") / n

    if not total:
        return mean
    variances, directions = leading_axes(times, size, count)
    some = variances > 1e-11 * variances[0]
    variances, directions = variances[some], directions[:, some]
    scaled = directions / np.sqrt(variances)
    error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(variances))).max())
    return Axes(n, mean.base, mean.rest, directions, variances, total, error)


def whiten(vectors: DataFrame, column: str, components: int = 32, carry: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """Columns ``carry`` of every vector, once for each of its ``components`` first principal components.

    ``column`` holds arrays of longs. ``whitened`` is the centred vector along the component's axis, over the
    square root of the variance there; ``explained`` is that variance's share of all. ``deviation`` is the
    exact sum of ``(n * x - sum)²`` over the entries, null where that is no long. ``identity_error`` tells how
    far the covariance of the results is from the identity.

    Null vectors, those with null entries and those of another length than most (of equally common
    lengths, the longest) are left out. Axes without variance have no component. The vectors are read some
    dozens of times, so store them first where they are costly to compute. Only matrices of a vector's
    length and one and a half times ``components`` columns pass through the driver.
    """
    whole = vectors.where(F.col(column).isNotNull() & F.forall(column, lambda c: c.isNotNull()))
    lengths = whole.groupBy(F.size(column).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    whole = whole.where(F.size(column) == size).select(*carry, F.col(column).alias("_vector"))
    axes = fit_axes(whole.select("_vector"), size, components)
    count = len(axes.variances)

    def project(batches):
        for batch in batches:
            for part, x in _matrices(batch, len(carry), size):
                rows = pa.array(np.repeat(np.arange(len(x)), count))
                found = axes.centred(x) @ (axes.directions / np.sqrt(axes.variances))
                made = [
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), axes.n)),
                    pa.array(axes.deviations(x), pa.int64()).take(rows),
                    pa.array(found.ravel()),
                    pa.array(np.tile(axes.variances / (axes.total or 1.0), len(x))),
                    pa.array(np.full(len(rows), axes.identity_error)),
                ]
                kept = [c.take(rows) for c in part.columns[: len(carry)]]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=names)

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema.fields[: len(carry)]]
    names = [*carry, *(part.split()[0] for part in RESULT.split(", "))]
    return whole.mapInArrow(project, ", ".join([*kinds, RESULT]))
