"""Whitened principal components of embeddings, by incremental eigendecomposition.

Each task keeps the spectrum of the vectors that it has seen. New vectors are centred and added
by rank-one updates, whose eigenvalues are the roots of a secular equation; values that an update
leaves alone, or that coincide, are deflated first. A block of vectors is condensed by QR into
as many rows as there are dimensions, which have the same scatter. The spectra of all
tasks are then joined by the same updates, some at a time. A last pass over all vectors
projects them on the joined eigenvectors, and the eigenvectors of that small matrix correct
what rounding has left (Rayleigh-Ritz).

Entries become whole numbers first, ``floor(scale * entry) + offset``, so that counts, sums and
deviations are exact whatever the order of the rows.

Defined results: rows whose vector is null, or holds null or non-finite entries, are left out. So
are vectors of another length than the most common one (of equally common ones, the longest). Equal
vectors count each time. Components without variance have no whitened value (null). A deviation beyond
the range of a long is null. What reaches the driver has the size of one covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shared import read_table, row_of, save_table

FAN_IN = 16  # spectra joined in one task
BLOCK = 1024  # vectors condensed at a time
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class WhiteningRules:
    components: int = 32
    scale: int = 64
    offset: int = 1_000_000


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - root)), and poles - root for each root (a row each).

    poles rise strictly and weights are positive, so one root follows each pole. Every root is
    found as its distance to the nearer pole, by fitting a function with the two poles around it.
    """
    size = len(poles)
    own = np.arange(size)
    gap = np.append(np.diff(poles), weights.sum())
    ahead = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1) < 0
    ahead[-1] = False
    distance = poles - (poles + np.where(ahead, gap, 0))[:, None]
    distance[own[ahead], own[ahead] + 1] = 0
    low, high = np.where(ahead, -gap / 2, 0), np.where(ahead, 0, gap / 2)
    high[-1] = gap[-1]
    root = (low + high) / 2
    left = np.tri(size, dtype=bool)
    following = np.minimum(own + 1, size - 1)
    for _ in range(60):
        apart = distance - root[:, None]
        terms = weights / apart
        value = 1 + terms.sum(axis=1)
        slopes = terms / apart
        before = np.where(left, slopes, 0).sum(axis=1)
        after = slopes.sum(axis=1) - before
        low, high = np.where(value < 0, root, low), np.where(value >= 0, root, high)
        a, b = apart[own, own], apart[own, following]
        c = value - a * before - b * after
        p, q = (a + b) * value - a * b * (before + after), a * b * value
        spread = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(all="ignore"):  # a step that is no number is replaced by halving
            step = np.where(p <= 0, (p - spread) / (2 * c), 2 * q / (p + spread))
            step[-1] = a[-1] + a[-1] ** 2 * before[-1] / (value[-1] - a[-1] * before[-1])
        inside = (root + step > low) & (root + step < high)
        moved = np.where(inside, root + step, (low + high) / 2)
        done = np.abs(moved - root) <= 4 * EPS * np.abs(root)
        root = moved
        if done.all():
            break
    origin = np.where(ahead, poles + gap, poles)
    return origin + root, distance - root[:, None]


class Spectrum:
    """Count, mean and eigendecomposition of the scatter of a set of vectors."""

    def __init__(self, size: int):
        self.count, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, count: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Join with count vectors around mean, whose scatter is that of the centred rows."""
        shift, total = mean - self.mean, self.count + count
        for row in rows:
            self._update(row)
        if self.count:
            self._update(shift * np.sqrt(self.count / total * count))
        self.mean = self.mean + shift * (count / total)
        self.count = total

    def add_block(self, block: np.ndarray) -> None:
        mean = block.mean(axis=0)
        self.add(len(block), mean, np.linalg.qr(block - mean, mode="r"))

    def _update(self, row: np.ndarray) -> None:
        part = row @ self.vectors
        tiny = 8 * EPS * max(self.values[-1], part @ part)
        if not tiny:
            return
        # values that coincide: turn their eigenvectors so that the last alone takes the whole part
        starts = np.flatnonzero(np.append(True, np.diff(self.values) > tiny))
        for a, b in zip(starts, np.append(starts[1:], len(part))):
            if b - a > 1 and np.any(part[a:b - 1]):
                length = np.linalg.norm(part[a:b])
                mirror = part[a:b].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, a:b] -= 2 * np.outer(self.vectors[:, a:b] @ mirror, mirror)
                part[a:b] = 0
                part[b - 1] = length
        live = np.flatnonzero(np.abs(part) * np.linalg.norm(part) > tiny)
        if len(live):
            part = row @ self.vectors  # once more, since mirroring may have turned signs
            with np.errstate(all="ignore"):
                self.values[live], apart = secular_roots(self.values[live], part[live] ** 2)
            turned = part[live] / apart
            turned /= np.linalg.norm(turned, axis=1)[:, None]
            self.vectors[:, live] = self.vectors[:, live] @ turned.T
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


_PART = "part long, n long, sums array<long>, mean array<double>, axes array<double>"


def _packed(part: int, sums: np.ndarray, s: Spectrum) -> pa.RecordBatch:
    axes = (s.vectors * np.sqrt(np.maximum(s.values, 0))).T  # rows with the scatter of the set
    lists = [pa.array([v.ravel()], pa.list_(t)) for v, t in
             ((sums, pa.int64()), (s.mean, pa.float64()), (axes, pa.float64()))]
    return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([s.count]), *lists],
                                      ["part", "n", "sums", "mean", "axes"])


def _spectrum_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    found = sums = None
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("x"))
            if found is None:
                found, sums = Spectrum(x.shape[1]), np.zeros(x.shape[1], dtype=np.int64)
            sums += x.sum(axis=0)
            for at in range(0, len(x), BLOCK):
                found.add_block(x[at:at + BLOCK].astype(float))
    if found is not None:
        yield _packed(TaskContext.get().partitionId(), sums, found)


def _join_spectra(table: pa.Table) -> pa.Table:
    found = sums = None
    for batch in table.to_batches():
        means, totals = _matrix(batch.column("mean")), _matrix(batch.column("sums"))
        for i, count in enumerate(batch.column("n").to_pylist()):
            if found is None:
                found, sums = Spectrum(means.shape[1]), np.zeros(means.shape[1], dtype=np.int64)
            sums += totals[i]
            axes = batch.column("axes")[i].values.to_numpy().reshape(-1, len(sums))
            found.add(count, means[i], axes)
    return pa.Table.from_batches([_packed(table.column("part")[0].as_py() // FAN_IN, sums, found)])


def _summed(rows: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the products of every two entries of project(x)."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = project(_matrix(batch.column("x")))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())],
                                         ["place", "total"])

    sums = rows.select("x").mapInArrow(products, "place long, total double").groupBy("place").agg(
        F.sum("total").alias("total")).orderBy("place").collect()  # as many values as a covariance matrix
    return np.array([r.total for r in sums] or np.zeros(size * size)).reshape(size, size)


def _scored(n: int, sums: np.ndarray, axes: np.ndarray):
    """Adds the exact deviation and the whitened values of every x."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = n * _matrix(batch.column("x")) - sums
            if np.abs(apart).max() < (1 << 31) / len(sums) ** 0.5:
                deviation = (apart ** 2).sum(axis=1)
            else:
                deviation = [v if v < 1 << 63 else None for v in (apart.astype(object) ** 2).sum(axis=1)]
            white = pa.array(((apart / n) @ axes).ravel(), from_pandas=True)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * axes.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(ends, white)],
                ["row", "deviation", "whitened"])

    return score


def whole_vectors(vectors: DataFrame, column: str, rules: WhiteningRules) -> DataFrame:
    """row and x, the vector in whole numbers, of every usable row."""
    entries = F.col(column).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.select(row_of(vectors), F.when(finite, entries).alias("entries")).where("size(entries) > 0")
    common = rows.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("entries") == (common["size"] if common else 0)).select("row", F.transform(
        "entries", lambda c: F.floor(c * rules.scale).cast("long") + rules.offset).alias("x"))


def whiten(vectors: DataFrame, column: str = "embedding", rules: WhiteningRules = WhiteningRules()) -> DataFrame:
    """row, n, deviation, whitened, explained and identity_error of every usable vector.

    whitened and explained are lists with an entry a component, the strongest first.
    """
    rows = whole_vectors(vectors, column, rules)
    parts = save_table(rows.select("x").mapInArrow(_spectrum_of_task, _PART), "spectra")
    while parts.count() > 1:
        parts = save_table(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(_join_spectra, _PART), "spectra")
    joined = parts.first()
    kind = rows.schema["row"].dataType.simpleString()
    if joined is None:
        return vectors.sparkSession.createDataFrame(
            [], f"row {kind}, n long, deviation long, whitened array<double>, explained array<double>, "
                "identity_error double")
    n, sums = joined.n, np.array(joined.sums)
    size = len(sums)
    basis = np.linalg.qr(np.array(joined.axes).reshape(size, size)[::-1].T)[0]
    small = _summed(rows, size, lambda x: (n * x - sums) / n @ basis) / n
    values, turn = np.linalg.eigh(small)
    values, axes = values[::-1], (basis @ turn)[:, ::-1]
    kept = min(rules.components, size)
    real = values[:kept] > size * EPS * values[0]
    white = np.where(real, axes[:, :kept] / np.sqrt(np.where(real, values[:kept], 1)), np.nan)
    used = white[:, real]
    count = used.shape[1]
    spread = _summed(rows, count, lambda x: (n * x - sums) / n @ used) / n
    error = float(np.abs(spread - np.eye(count)).max(initial=0))
    trace = float(values.sum())
    explained = [float(v) / trace if trace > 0 else 0.0 for v in np.maximum(values[:kept], 0)]
    return rows.mapInArrow(_scored(n, sums, white), f"row {kind}, deviation long, whitened array<double>").select(
        "row", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every stored embedding, one row each."""
    found = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select("row.vec_id", "n", "deviation", "identity_error", F.inline(F.arrays_zip(
        F.sequence(F.lit(1), F.size("whitened")).alias("component"), "whitened", "explained"))).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
