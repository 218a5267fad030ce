"""Whitens embeddings: turns them into components without correlation and of variance 1.

Entries become integers on a fine grid, so sums and cross-products are exact
and do not depend on how the rows are spread. Cross-products come from bits: in
a block of rows, each dimension's bits of one weight are packed into 64-bit
words, and the set bits that two such rows of words share, times their weights,
add up to the product. Only these sums, one per pair of dimensions, reach
Spark's driver, which centres them as integers and takes the eigenvectors.

Vectors that are null, empty or hold a null, infinite or undefined entry are
left out, and so are those whose length is not the most frequent one (the
longest of them, if several are). Repeated vectors count as often as they
stand there. Directions without any spread have no component, so equal vectors
give none. Entries beyond a million count as a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of the grid in one unit, and what is added to each entry.
STEPS, OFFSET = 1024, 100_000
#: Entries are held within this distance of zero.
BOUND = 1e6
#: Rows whose bits are packed and multiplied at once.
BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def on_grid(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` entries as rows of integers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.floor(STEPS * np.clip(entries, -BOUND, BOUND)).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of integers from zero up, as exact Python integers."""
    rows, size = x.shape
    bits = max(int(x.max(initial=0)).bit_length(), 1)
    padded = np.zeros((size, bits, -(-rows // 64) * 64), bool)
    padded[:, :, :rows] = (x.T[:, None, :] >> np.arange(bits)[:, None]) & 1
    planes = np.packbits(padded, axis=2).view(np.uint64)
    weights = np.array([[1 << (p + q) for q in range(bits)] for p in range(bits)], object)
    if rows << (2 * bits) < 1 << 63:
        weights = weights.astype(np.int64)
    out = np.zeros((size, size), object)
    for i in range(size):
        # Axes: bit of dimension i, other dimension, its bit, word.
        shared = np.bitwise_count(planes[i][:, None, None, :] & planes[None, i:]).sum(axis=3, dtype=np.int64)
        out[i, i:] = out[i:, i] = (shared * weights[:, None, :]).sum(axis=(0, 2)).astype(object)
    return out


def block_sums(x: np.ndarray) -> np.ndarray:
    """Exact cross-products of the rows of ``x`` with a 1 put before each: count, sums and products."""
    low = x.min(axis=0)
    sums = cross_products(np.hstack([np.ones((len(x), 1), np.int64), x - low]))
    # Adding ``low`` back to each row adds multiples of the products with the leading 1.
    low = np.concatenate([[0], low]).astype(object)
    sums = sums + np.outer(sums[:, 0], low)
    return sums + np.outer(low, sums[0])


WHITENED = "struct<components: array<double>, deviation: decimal(38,0)>"


class Whitening(NamedTuple):
    """Count and sums of the fitted rows on the grid, projections by column, and each one's share of the variance."""

    count: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]

    def apply(self, vector: Column) -> Column:
        """``components`` of a usable vector of the fitted length, and its exact ``deviation``.

        The deviation is the sum over dimensions of (count * x - sum) squared,
        x being the entry on the grid; null where it has over 38 digits.
        """
        count, sums, axes, _ = self
        means = np.array([s / count for s in sums])

        @F.arrow_udf(WHITENED)
        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                x = on_grid(vectors, len(sums))
                # 64 bits hold the squares unless the table is very large or an entry far out.
                furthest = count * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
                nearest = count * int(np.abs(x - np.rint(means).astype(np.int64)).max(initial=0) + 1)
                exact = np.int64 if furthest < 1 << 63 and nearest * nearest * len(sums) < 1 << 63 else object
                steps = x.astype(exact) * count - np.array(sums, exact)
                deviations = [Decimal(int(d)) if d < 10**38 else None for d in (steps * steps).sum(axis=1)]
                flat = ((x - means) @ axes).ravel()
                components = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1], flat)
                yield pa.StructArray.from_arrays([components, pa.array(deviations, pa.decimal128(38, 0))], ["components", "deviation"])

        return whiten(vector)


def fit(vectors: DataFrame, column: str, components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """The rows of ``vectors`` that take part, and their whitening; None if there are no rows."""
    vector = F.col(column)
    found = vectors.where(usable(vector))
    sizes = found.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    if not sizes:
        return found, None
    size = sizes[0]["size"]
    found = found.where(F.size(vector) == size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                total += block_sums(on_grid(batch.column(0).slice(start, BLOCK), size))
        i, j = np.triu_indices(size + 1)
        products = pa.array([Decimal(int(t)) for t in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), products], ["i", "j", "product"])

    parts = found.select(vector.alias("vector")).mapInArrow(sums, "i int, j int, product decimal(38,0)")
    total = np.zeros((size + 1, size + 1), object)
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        total[i, j] = total[j, i] = int(product)
    return found, _solve(total, components)


def _solve(total: np.ndarray, components: int) -> Whitening:
    count, sums = total[0, 0], total[0, 1:]
    centred = count * total[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / (count * count)).astype(np.float64)
    values, axes = np.linalg.eigh(covariance)
    # Below this, rounding alone makes an eigenvalue.
    spread = values > values[-1] * len(values) * np.finfo(np.float64).eps
    best = [i for i in reversed(range(len(values))) if spread[i]][:components]
    explained = (values[best] / np.trace(covariance)).tolist() if best else []
    return Whitening(count, sums.tolist(), axes[:, best] / np.sqrt(values[best]), explained)


def identity_error(components: Column, size: int) -> Column:
    """The largest entry of the covariance of ``size`` components minus the identity, as an aggregate."""
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    return F.greatest(*(F.abs(F.covar_pop(components[i], components[j]) - float(i == j)) for i, j in pairs), F.lit(0.0))
