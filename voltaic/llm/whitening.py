"""Whitened principal components of embeddings, from eigendecompositions that grow row by row.

Each partition keeps the spectrum of the rows it has seen: their count, sum,
and the eigenvalues and eigenvectors of their scatter about the mean. Another
row, or another partition's eigenvector, changes the scatter by a matrix of
rank one; the new eigenvalues are the roots of a secular equation. The merged
eigenvectors then span the space for one Rayleigh-Ritz step over all rows,
which removes what rounding has added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.tables import staged

#: Whole steps in one unit of an entry, and what is added to make steps positive.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
CHUNK_ROWS = 8192
#: Components with less than this share of all variance have no direction that could be whitened.
LEAST_VARIANCE = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances ``poles[j] - root[i]`` for the roots of 1 + sum(weights / (poles - root)) = 0.

    Poles are distinct and rise, weights are positive; each root lies between a
    pole and the next one. Roots are found as distances from the nearer pole,
    so that close ones keep their digits.
    """
    m = len(poles)
    if m == 1:
        return -weights[:, None]
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + upper) / 2
    nearer = np.arange(m)
    above = 1 + (weights / (poles - middle[:, None])).sum(axis=1) < 0
    nearer[:-1] += above[:-1]
    gaps = poles[None, :] - poles[nearer][:, None]
    low, high = poles - poles[nearer], upper - poles[nearer]
    low, high = np.where(above, middle - poles[nearer], low), np.where(above, high, middle - poles[nearer])
    step = (low + high) / 2
    # The poles around each root; the last root, beyond all poles, takes the last two.
    place, lower = np.arange(m), np.minimum(np.arange(m), m - 2)
    for _ in range(80):
        away = gaps - step[:, None]
        terms = weights / away
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        # Fit a function with the two poles around the root, and take its root.
        slopes = terms / away
        slope = slopes.sum(axis=1)
        left = np.cumsum(slopes, axis=1)[place, lower]
        first, second = away[place, lower], away[place, lower + 1]
        c = value - first * left - second * (slope - left)
        a = (first + second) * value - first * second * slope
        b = first * second * value
        root = np.sqrt(np.abs(a * a - 4 * b * c))
        root[-1] *= -1
        with np.errstate(divide="ignore", invalid="ignore"):
            change = np.where(a * root <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        done = (np.abs(value) <= 1e-15 * m * (1 + np.abs(terms).sum(axis=1))) | (np.abs(change) <= 1e-15 * np.abs(step))
        if done.all():
            break
        trial = step + change
        trial = np.where((trial > low) & (trial < high), trial, (low + high) / 2)
        step = np.where(done, step, trial)
    return gaps - step[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of a matrix after ``v v'`` is added to it."""
    z = vectors.T @ v
    size = max(values[-1], z @ z)
    if z @ z <= 1e-16 * size:
        return values, vectors
    # Deflation: of equal eigenvalues, turn the vectors so that only the last has a part in v.
    vectors, close = vectors.copy(), np.flatnonzero(np.diff(values) <= 1e-14 * size)
    for i in close:
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length
    # Eigenvectors without a part in v stay as they are.
    moved = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > 1e-16 * size)
    away = secular_roots(values[moved], z[moved] ** 2)
    turned = z[moved] / away
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    values = values.copy()
    nearest = np.abs(away).argmin(axis=1)
    rows = np.arange(len(moved))
    values[moved] = values[moved][nearest] - away[rows, nearest]
    vectors[:, moved] = vectors[:, moved] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, exact sum, and the eigenvalues and eigenvectors of the scatter of some rows."""

    count: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, rows: np.ndarray) -> Spectrum:
        """Take in a block of whole-number rows.

        The triangular factor of the centred block has the block's scatter in at
        most as many rows as there are dimensions; these are what is added.
        """
        total = rows.sum(axis=0)
        factor = np.linalg.qr(rows - total / len(rows), mode="r")
        return self.merge(Spectrum(len(rows), total, np.ones(len(factor)), factor.T))

    def merge(self, other: Spectrum) -> Spectrum:
        """Add the other rows' scatter, one direction at a time, and that between the two means."""
        if not self.count or not other.count:
            between = np.zeros(len(self.total))
        else:
            apart = other.total / other.count - self.total / self.count
            between = np.sqrt(self.count / (self.count + other.count) * other.count) * apart
        values, vectors = self.values, self.vectors
        for v in [*(other.vectors * np.sqrt(np.maximum(other.values, 0))).T, between]:
            values, vectors = add_rank_one(values, vectors, v)
        return Spectrum(self.count + other.count, self.total + other.total, values, vectors)


def whole_steps(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole and finite, and their entries as whole steps."""
    width = pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False)
    entries = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(vectors)), np.maximum(width, 0))
    usable = width > 0
    usable[owner[~np.isfinite(entries)]] = False
    # Beyond this, steps and sums of steps don't fit in 64 bits.
    steps = np.floor(np.clip(entries[usable[owner]] * STEPS, -(2.0**40), 2.0**40)).astype(np.int64) + SHIFT
    return usable, steps


def matrix(part: pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(part.column("steps")).to_numpy().reshape(part.num_rows, -1)


def as_lists(rows: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))


def pair_sums(fit: DataFrame, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sums of products of the rows' coordinates in ``basis``, over all rows about ``centre``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((basis.shape[1], basis.shape[1]))
        for part in batches:
            if part.num_rows:
                y = (matrix(part) - centre) @ basis
                sums += y.T @ y
        yield pa.RecordBatch.from_arrays([as_lists(sums.reshape(1, -1))], ["sums"])

    sums = fit.mapInArrow(add_up, "sums array<double>").rdd.map(lambda row: np.array(row["sums"])).treeReduce(np.add)
    return sums.reshape(basis.shape[1], -1)


def spectrum_of(fit: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows: one in each partition, merged in a tree."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for part in batches:
            for start in range(0, part.num_rows, CHUNK_ROWS):
                found = found.add(matrix(part.slice(start, CHUNK_ROWS)))
        if found.count:
            columns = [found.total[None], found.values[None], found.vectors.reshape(1, -1)]
            yield pa.RecordBatch.from_arrays([pa.array([found.count]), *map(as_lists, columns)], ["n", "total", "values", "vectors"])

    def read(row) -> Spectrum:
        return Spectrum(row["n"], np.array(row["total"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))

    parts = fit.mapInArrow(grow, "n bigint, total array<bigint>, values array<double>, vectors array<double>")
    return parts.rdd.map(read).treeReduce(Spectrum.merge)


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector on the leading principal components.

    Entries are rounded down to 1/64. Components come from the distinct rounded
    vectors, so copies don't weigh more. Returns, for each row and component:
    ``vec_id``, ``component`` from 1, ``n`` (distinct vectors), ``deviation``
    (the row's squared distance from the mean, times n squared; null beyond 64
    bits), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Rows whose vector is null, empty, or holds a null or non-finite entry are
    left out, and so are those of another length than most. Components without
    variance are left out. Repeated ids and null ids are rows like any other.
    """

    def to_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            usable, steps = whole_steps(part.column("vector"))
            kept = part.filter(pa.array(usable))
            ends = np.append(0, np.cumsum(pc.list_value_length(kept.column("vector")).to_numpy(zero_copy_only=False))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([kept.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(steps))], ["id", "steps"])

    source = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = source.schema["id"].dataType.simpleString()
    usable = source.mapInArrow(to_steps, f"id {id_type}, steps array<bigint>")
    output = f"{id_col} {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    distinct = staged(usable.select("steps").distinct())
    widths = distinct.groupBy(F.size("steps").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None or widths["count"] < 2:
        return rows.sparkSession.createDataFrame([], output)
    size = widths["width"]
    fit = distinct.where(F.size("steps") == size)
    rough = spectrum_of(fit, size)
    n, total = rough.count, rough.total
    centre = total / n

    # Rayleigh-Ritz: solve the problem once more in the space of the merged eigenvectors.
    basis = np.linalg.qr(rough.vectors)[0]
    scatter = pair_sums(fit, centre, basis) / n
    variance, turn = np.linalg.eigh((scatter + scatter.T) / 2)
    leading = np.argsort(-variance, kind="stable")[:components]
    leading = leading[variance[leading] > LEAST_VARIANCE * variance.sum()]
    if not len(leading):
        return rows.sparkSession.createDataFrame([], output)
    explained = variance[leading] / variance.sum()
    scaled = basis @ turn[:, leading] / np.sqrt(variance[leading])
    error = float(np.abs(pair_sums(fit, centre, scaled) / n - np.eye(len(leading))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(leading)
        for part in batches:
            if not part.num_rows:
                continue
            steps = matrix(part)
            apart = n * (steps - SHIFT) - (total - n * SHIFT)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            count = part.num_rows * k
            columns = [
                part.column("id").take(pa.array(np.repeat(np.arange(part.num_rows), k))),
                np.tile(np.arange(1, k + 1, dtype=np.int32), part.num_rows),
                np.full(count, n),
                pa.array(np.repeat((apart**2).sum(axis=1), k), mask=np.repeat(~fits, k)),
                ((steps - centre) @ scaled).ravel(),
                np.tile(explained, part.num_rows),
                np.full(count, error),
            ]
            names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    return usable.where(F.size("steps") == size).mapInArrow(project, output)
