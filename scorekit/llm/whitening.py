"""Whitening of embeddings: exact covariances from bit planes, then principal components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 64
"""Steps per unit to which components are rounded down."""

_LARGEST = 2.0**54
_LIMB = 40
_NO_VARIANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` has found; ``apply`` whitens vectors with it.

    ``n`` vectors of ``size`` components were fitted.  ``low`` is the smallest grid value of
    each dimension, and ``sums`` are the sums of the values less that.  ``directions`` has one
    column per principal component, by falling variance, divided by its standard deviation.
    ``explained`` is each component's share of the variance; 0 marks a component in which the
    vectors don't differ.
    """

    n: int
    size: int
    low: np.ndarray
    span: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]

    def apply(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
        """One row per usable vector: ``vec_id``, ``deviation`` and ``whitened``.

        ``deviation`` is the exact sum over all dimensions of (n x - S)^2, where x are the grid
        values and S their sums over the fitted vectors; NULL if it has over 38 digits.
        ``whitened`` has the coordinates; over the fitted vectors their covariance is the
        identity, apart from components without variance, whose coordinates are 0.
        """

        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                off = self._deviations(_grid(batch, self.size))
                total = [int(t) if t < 10**38 else None for t in (off * off).sum(axis=1)]
                flat = pa.array(self._whitened(off).ravel())
                ends = pa.array(np.arange(len(total) + 1, dtype=np.int32) * self.directions.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(total, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, flat)], ["vec_id", "deviation", "whitened"])

        return _usable(vectors, id_col, vector_col, self.size).mapInArrow(rows, "vec_id long, deviation decimal(38,0), whitened array<double>")

    def identity_error(self, vectors: DataFrame, vector_col: str = "embedding") -> float:
        """The largest entry by which the covariance of whitened vectors misses the identity."""
        width = self.directions.shape[1] + 1

        def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, width))
            for batch in batches:
                w = self._whitened(self._deviations(_grid(batch, self.size)))
                w = np.column_stack([np.ones(len(w)), w])  # so that the products hold count and sums too
                total += w.T @ w
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width, dtype=np.int32)), pa.array(total.ravel())], ["at", "value"])

        parts = _usable(vectors, None, vector_col, self.size).mapInArrow(moments, "at int, value double")
        total = np.zeros(width * width)
        for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
            total[at] = value
        total = total.reshape(width, width)
        if total[0, 0] == 0:
            return 0.0
        mean = total[0, 1:] / total[0, 0]
        real = np.flatnonzero(self.explained)
        error = total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(width - 1)
        return float(np.abs(error[np.ix_(real, real)]).max(initial=0.0))

    def _deviations(self, grid: np.ndarray) -> np.ndarray:
        """n x - S, exactly: as Python integers where squares could pass 64 bits."""
        small = 2 * (self.n * self.span).bit_length() + self.size.bit_length() < 63
        return self.n * (grid - self.low).astype(np.int64 if small else object) - self.sums.astype(np.int64 if small else object)

    def _whitened(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(np.float64) @ self.directions


def fit_whitening(vectors: DataFrame, components: int = 32, vector_col: str = "embedding") -> Whitening | None:
    """Principal components of all vectors, from exact sums of products; None without vectors.

    Vectors that are NULL or empty, or hold NULL, non-finite or huge (2^54) components are left
    out, and so are those whose length isn't the most common one.  Repeated rows count each.
    Components become whole numbers, ``floor(64 c)``; a constant added to all of a dimension
    changes nothing, so each is shifted to start at 0.

    Every task packs bit a of dimension i across its rows into 64-bit words.  The number of
    common ones of two such planes, weighted by 2^(a + b), adds up to the sum of x_i x_j.
    Those sums are whole numbers, added up over all tasks without rounding and centred before
    any division.  Only they reach the driver: one row for each pair of dimensions.
    """
    lengths = _usable(vectors, None, vector_col).groupBy(F.size("v").alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    n, size = most["count"], most["size"]
    rows = _usable(vectors, None, vector_col, size)

    def bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grid = _grid(batch, size)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(grid.min(axis=0)), pa.array(grid.max(axis=0))], ["i", "low", "high"])

    found = rows.mapInArrow(bounds, "i int, low long, high long").groupBy("i").agg(F.min("low"), F.max("high")).orderBy("i").collect()
    low, span = np.array([r[1] for r in found]), max(r[2] - r[1] for r in found)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = 0, np.zeros(size, dtype=object)
        for batch in batches:
            x = _grid(batch, size) - low
            counts, sums = counts + common_ones(x, span.bit_length()), sums + x.astype(object).sum(axis=0)
        if np.ndim(counts):
            i, j = np.triu_indices(size)
            cells = np.concatenate([weigh(counts)[i, j], sums])
            limbs = [pa.array((cells >> s & (1 << _LIMB) - 1).astype(np.int64)) for s in range(0, 4 * _LIMB, _LIMB)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), *limbs], ["at", "a", "b", "c", "d"])

    parts = rows.mapInArrow(products, "at int, a long, b long, c long, d long").groupBy("at").agg(*[F.sum(c) for c in "abcd"])
    cells = {r[0]: sum(limb << s * _LIMB for s, limb in enumerate(r[1:])) for r in parts.collect()}
    i, j = np.triu_indices(size)
    sums = np.array([cells[len(i) + k] for k in range(size)], dtype=object)
    covariance = np.zeros((size, size))
    for at, (a, b) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
        covariance[a, b] = covariance[b, a] = (n * cells[at] - sums[a] * sums[b]) / (n * n)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    variances, directions, total = variances[order], directions[:, order], np.trace(covariance)
    real = variances > _NO_VARIANCE * total
    explained = np.where(real, variances / (total or 1.0), 0.0)
    return Whitening(n, size, low, span, sums, directions * real / np.sqrt(np.where(real, variances, 1.0)), explained.tolist())


def common_ones(x: np.ndarray, bits: int) -> np.ndarray:
    """For whole numbers from 0, the rows in which bit a of dimension i and bit b of dimension j
    are both set, as an array over (a, i, b, j)."""
    n, size = x.shape
    planes = np.zeros((bits, size, -(-n // 64) * 64), dtype=np.uint8)
    for a in range(bits):
        planes[a, :, :n] = (x >> a & 1).T
    words = np.packbits(planes.reshape(bits * size, planes.shape[2]), axis=1).view(np.uint64)
    ones = np.zeros((len(words), len(words)), dtype=np.int64)
    for p in range(len(words)):
        ones[p, p:] = ones[p:, p] = np.bitwise_count(words[p:] & words[p]).sum(axis=1, dtype=np.int64)
    return ones.reshape(bits, size, bits, size)


def weigh(ones: np.ndarray) -> np.ndarray:
    """The sums of x_i x_j as Python integers, from the counts of ``common_ones``."""
    bits, size = ones.shape[:2]
    total = np.zeros((size, size), dtype=object)
    for a in range(bits):
        for b in range(bits):
            total += ones[a, :, b].astype(object) << a + b
    return total


def _usable(vectors: DataFrame, id_col: str | None, vector_col: str, size: int | None = None) -> DataFrame:
    ids = [F.col(id_col).cast("long").alias("vec_id")] if id_col else []
    rows = vectors.select(*ids, F.col(vector_col).cast("array<double>").alias("v"))
    fine = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < _LARGEST))  # false for NaN
    return rows.where(F.col("v").isNotNull() & (F.size("v") > 0 if size is None else F.size("v") == size) & fine)


def _grid(batch: pa.RecordBatch, size: int) -> np.ndarray:
    v = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False)
    return np.floor(GRID * v.reshape(-1, size)).astype(np.int64)
