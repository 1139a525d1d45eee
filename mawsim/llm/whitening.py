"""Whitening of embeddings by incremental eigendecomposition.

Every partition keeps the eigenvalues and eigenvectors of the scatter matrix of
the vectors it has read.  New vectors enter as centred rank-one updates: the new
eigenvalues are the roots of a secular equation, after directions that the
update does not move have been set aside (deflation; Gu and Eisenstat, 1994).  A
block of vectors is first turned into as many rows as a vector has numbers, with
the same scatter, so that the cost of a vector does not hold an eigenproblem.
The spectra of partitions are combined by such updates too, 16 at a time.  A last
pass over all vectors (Rayleigh-Ritz) removes what rounding has left.

Numbers are taken on a grid, as whole multiples of 1 / ``SCALE`` plus an offset,
so that sums and deviations are exact.

Defined results: a vector takes no part if it is null, empty or holds a null or
non-finite number; neither does one whose length differs from the most common
length (the longer one in a tie); numbers beyond 2^30 count as 2^30.  Equal rows
count as often as they occur.  Directions without variance are no components, so
equal vectors or a single one have none.  Without usable vectors the result is
empty.  Input columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SCALE, OFFSET, LARGEST = 1024, 100_000, 2.0 ** 30
# Numbers held at once, and spectra that one task combines.
BLOCK_NUMBERS, FAN_IN = 1 << 21, 16
PART = "length int, n long, sums array<long>, numbers array<double>"


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Distances ``root - pole`` (a row per root) for 1 + sum(squares / (poles - root)) = 0.

    Poles ascend, and there is one root above each.  A root is found by its
    distance to the nearer pole, first by its power of two, then by halving, so
    that distances keep their relative precision.
    """
    m = len(poles)
    gaps = np.append(np.diff(poles), squares.sum())
    from_left = poles[None, :] - poles[:, None]
    value = lambda shifted, step: 1 + (squares / (shifted - step[:, None])).sum(axis=1)
    right = value(from_left, gaps / 2) < 0
    right[-1] = False
    nearest = np.arange(m) + right
    shifted, sign = poles[None, :] - poles[nearest, None], np.where(right, -1.0, 1.0)
    # The last root may lie anywhere up to the end of its interval.
    widest = np.where(np.arange(m) == m - 1, gaps, gaps / 2)
    low, high = np.zeros(m), np.full(m, 256.0)
    for _ in range(8):
        middle = (low + high) / 2
        nearer = value(shifted, sign * widest * 2.0 ** -middle) * sign > 0
        low, high = np.where(nearer, middle, low), np.where(nearer, high, middle)
    low, high = widest * 2.0 ** -high, widest * 2.0 ** -low
    root = (low + high) / 2
    for _ in range(60):
        # Times the distance, the equation has no pole nearby: the precision doubles with nearly every step.
        inverse = 1 / (shifted - (sign * root)[:, None])
        level = (1 + inverse @ squares) * sign
        slope = (inverse * inverse) @ squares
        low, high = np.where(level > 0, low, root), np.where(level > 0, root, high)
        new = root - root * level / (level + root * slope)
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        done = (np.abs(new - root) <= 1e-8 * root).all()
        root = new
        if done:
            break
    return (sign * root)[:, None] - shifted


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding ``row`` times itself."""
    weights = row @ vectors
    size = np.sqrt(weights @ weights)
    tolerance = 8 * np.finfo(float).eps * max(values[-1], size * size)
    if size * size <= tolerance:
        return values, vectors
    vectors = vectors.copy()
    # Among equal eigenvalues the basis is free: turn it so that one direction takes the whole update.
    starts = np.flatnonzero(np.append(True, np.diff(values) > tolerance))
    for start, stop in zip(starts, np.append(starts[1:], len(values))):
        if stop - start > 1:
            mirror = weights[start:stop].copy()
            length = np.copysign(np.sqrt(mirror @ mirror), mirror[-1])
            mirror[-1] += length
            if length:
                mirror /= np.sqrt(mirror @ mirror)
                vectors[:, start:stop] -= 2 * np.outer(vectors[:, start:stop] @ mirror, mirror)
            weights[start:stop], weights[stop - 1] = 0, -length
    moved = np.flatnonzero(np.abs(weights) * size > tolerance)
    poles = values[moved]
    distance = secular_roots(poles, weights[moved] ** 2)
    # The weights that fit the computed roots exactly keep the new vectors orthogonal.
    ratio = poles[:, None] - poles[None, :]
    np.fill_diagonal(ratio, 1)
    fitted = np.copysign(np.sqrt(np.abs(np.prod(distance / ratio, axis=0))), weights[moved])
    turned = fitted[:, None] / -distance.T
    turned /= np.sqrt((turned ** 2).sum(axis=0))
    values, vectors[:, moved] = values.copy(), vectors[:, moved] @ turned
    values[moved] = poles + np.diagonal(distance)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sums of a set of vectors, and the spectrum of their scatter matrix."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length, np.int64), np.zeros(length), np.eye(length))

    def add_rows(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with these sums, whose scatter about their own mean is that of ``rows``."""
        if self.n:
            between = self.sums / self.n - sums / n
            rows = np.vstack([rows, between * np.sqrt(self.n * n / (self.n + n))])
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, grid: np.ndarray) -> None:
        sums = grid.sum(axis=0)
        rows = grid - sums / len(grid)
        self.add_rows(len(grid), sums, np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows)

    def add(self, other: Spectrum) -> None:
        self.add_rows(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


@dataclass
class Whitener:
    """Mean of the vectors on the grid (as sums), components as columns, and what they explain."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (grid * self.n - self.sums) / self.n

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.components / np.sqrt(self.values))

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Exact squared length of ``n * vector - sums``; null where it needs more than 63 bits."""
        far = grid * self.n - self.sums
        if np.abs(far).max(initial=0).astype(float) ** 2 * far.shape[1] < 2.0 ** 62:
            return (far * far).sum(axis=1).tolist()
        exact = [sum(v * v for v in row) for row in far.tolist()]
        return [v if v < 1 << 63 else None for v in exact]


def _grids(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Usable vectors on the grid, by length: the batch, the rows used and their whole numbers."""
    for whole in batches:
        lengths = pc.fill_null(pc.list_value_length(whole.column(column)), 0)
        step = max(1, BLOCK_NUMBERS // max(pc.max(lengths).as_py() or 1, 1))
        for start in range(0, whole.num_rows, step):
            batch = whole.slice(start, step)
            sizes = lengths.slice(start, step).to_numpy(zero_copy_only=False)
            numbers = pc.fill_null(batch.column(column).flatten().cast(pa.float64()), np.nan).to_numpy()
            first = np.cumsum(sizes) - sizes
            for length in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == length)
                block = numbers[first[rows][:, None] + np.arange(length)]
                fit = np.isfinite(block).all(axis=1)
                if fit.any():
                    block = np.clip(block[fit], -LARGEST, LARGEST)
                    yield batch, rows[fit], np.floor(block * SCALE).astype(np.int64) + OFFSET


def _rows(parts: dict[int, tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [[length, n, sums, numbers] for length, (n, sums, numbers) in parts.items()]
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array([c[i] for c in columns], t) for i, t in enumerate(types)],
                                      ["length", "n", "sums", "numbers"])


def _combined(parts: DataFrame, add: Callable, tasks: int) -> DataFrame:
    """Combine the rows of all partitions, a few at a time; the last task keeps the most common length."""
    while True:
        last = tasks <= FAN_IN
        tasks = 1 if last else -(-tasks // FAN_IN)

        def combine(batches: Iterator[pa.RecordBatch], last: bool = last) -> Iterator[pa.RecordBatch]:
            found: dict[int, tuple] = {}
            for batch in batches:
                for length, n, sums, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                    new = (n, np.array(sums, np.int64), np.array(numbers))
                    found[length] = add(length, found[length], new) if length in found else new
            if last and found:
                best = max(found, key=lambda length: (found[length][0], length))
                found = {best: found[best]}
            yield _rows(found)

        parts = parts.repartition(tasks).mapInArrow(combine, PART)
        if last:
            return parts


def _packed(s: Spectrum) -> tuple[int, np.ndarray, np.ndarray]:
    return s.n, s.sums, np.concatenate([s.values, s.vectors.ravel()])


def _unpacked(length: int, part: tuple[int, np.ndarray, np.ndarray]) -> Spectrum:
    n, sums, numbers = part
    return Spectrum(n, sums, numbers[:length], numbers[length:].reshape(length, length))


def _add_spectra(length: int, one: tuple, two: tuple) -> tuple:
    spectrum = _unpacked(length, one)
    spectrum.add(_unpacked(length, two))
    return _packed(spectrum)


def _add_numbers(length: int, one: tuple, two: tuple) -> tuple:
    return one[0] + two[0], one[1], one[2] + two[2]


def fit(vectors: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitener | None:
    """Leading components of all usable vectors; None if there are none.

    Three passes: spectra, refinement, and the measured error of the whitening.
    Only numbers of the size of one covariance matrix reach the driver.
    """
    vectors = vectors.select(vector_col)
    tasks = vectors.rdd.getNumPartitions()
    context = vectors.sparkSession.sparkContext

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Spectrum] = {}
        for _, _, grid in _grids(batches, vector_col):
            found.setdefault(grid.shape[1], Spectrum.empty(grid.shape[1])).add_vectors(grid)
        yield _rows({length: _packed(s) for length, s in found.items()})

    def products(project: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
        """Sum over all vectors of the outer product of their projection."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = 0.0, 0
            for _, _, grid in _grids(batches, vector_col):
                if grid.shape[1] == length:
                    seen = project(grid)
                    total, n = total + seen.T @ seen, n + len(seen)
            yield _rows({length: (n, np.empty(0, np.int64), total.ravel())} if n else {})

        row = _combined(vectors.mapInArrow(run, PART), _add_numbers, tasks).first()
        side = round(len(row["numbers"]) ** 0.5)
        return np.array(row["numbers"]).reshape(side, side)

    row = _combined(vectors.mapInArrow(spectra, PART), _add_spectra, tasks).first()
    if row is None:
        return None
    length = row["length"]
    found = _unpacked(length, (row["n"], np.array(row["sums"], np.int64), np.array(row["numbers"])))
    basis = np.linalg.qr(found.vectors)[0]
    rough = context.broadcast(Whitener(found.n, found.sums, basis, np.ones(length), np.ones(length)))
    values, turned = np.linalg.eigh(products(lambda grid: rough.value.whiten(grid), length) / found.n)
    values, turned = values[::-1], turned[:, ::-1]
    kept = np.flatnonzero(values > 1e-12 * max(values[0], 1e-300))[:components]
    model = Whitener(found.n, found.sums, (basis @ turned)[:, kept], values[kept], values[kept] / values.sum())
    if len(kept):
        shared = context.broadcast(model)
        covariance = products(lambda grid: shared.value.whiten(grid), length) / found.n
        model.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return model


def whiten(vectors: DataFrame, model: Whitener | None, vector_col: str = "embedding") -> DataFrame:
    """Usable vectors with ``whitened`` (a number per component) and ``deviation`` from the mean."""
    fields = [f for f in vectors.schema.fields if f.name.lower() not in ("whitened", "deviation")]
    names = [f.name for f in fields]
    added = T.StructType.fromDDL("whitened array<double>, deviation long").fields
    if model is None:
        return vectors.sparkSession.createDataFrame([], T.StructType(fields + added))
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, grid in _grids(batches, vector_col):
            if grid.shape[1] == len(shared.value.sums):
                white = shared.value.whiten(grid)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows)).columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                     pa.array(shared.value.deviations(grid), pa.int64())], [*names, "whitened", "deviation"])

    return vectors.select(*names).mapInArrow(run, T.StructType(fields + added))
