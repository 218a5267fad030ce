"""Exact sums against Python integers, and the properties of whitened vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelchurn.llm import whitening


@pytest.fixture(scope="module")
def vectors():
    """(vec_id, embedding): dependent dimensions, a constant one, repeated rows and rows that can't take part."""
    rng = random.Random(2)
    rows = []
    for i in range(900):
        a, b, c = rng.gauss(0, 1), rng.gauss(1, 0.2), rng.gauss(-3, 2)
        rows.append((i, [a, a + b, c, 0.5, c - a]))
    rows += [(900 + i, rows[7][1]) for i in range(50)]
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0]]
    return rows, [(2000 + i, v) for i, v in enumerate(odd)]


def grid(rows):
    return [[math.floor(1024 * np.float64(np.float32(c))) + 100_000 for c in v] for _, v in rows]


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, top in ((1, 1), (63, 5), (200, 2000), (130, 2**40)):
        x = rng.integers(0, top, (rows, 4))
        plain = x.astype(object)
        assert (whitening.cross_products(x) == plain.T @ plain).all()
        ones = np.hstack([np.ones((rows, 1), object), plain - 7])
        assert (whitening.block_sums(x - 7) == ones.T @ ones).all()


def test_whitening(spark, vectors):
    good, odd = vectors
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>").repartition(4).withColumn("i", F.lit(1))
    found, fitted = whitening.fit(table, "embedding")
    assert {r.vec_id for r in found.select("vec_id").collect()} == {i for i, _ in good}
    x = np.array(grid(good), object)
    assert fitted.count == len(good) and fitted.sums == x.sum(axis=0).tolist()
    # Three directions have spread, besides what rounding to the grid adds.
    values = np.linalg.eigvalsh(np.cov(x.astype(float).T, bias=True))[::-1]
    assert np.allclose(fitted.explained, values[: len(fitted.explained)] / values.sum(), rtol=1e-6, atol=1e-12)
    rows = found.select("vec_id", fitted.apply(F.col("embedding")).alias("w")).select("vec_id", "w.*").collect()
    steps = len(good) * x - x.sum(axis=0)
    exact = {i: int((s * s).sum()) for (i, _), s in zip(good, steps)}
    assert {r.vec_id: int(r.deviation) for r in rows} == exact
    white = np.array([r.components for r in rows])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(white.shape[1])).max() < 1e-6
    size = white.shape[1]
    whole = found.select(fitted.apply(F.col("embedding"))["components"].alias("c"))
    assert whole.agg(whitening.identity_error(F.col("c"), size)).first()[0] < 1e-6


def test_large_counts_and_far_entries(spark):
    """Deviations stay exact beyond 64 bits."""
    rows = [(0, [1e30, 0.0]), (1, [-2.5, 1.0]), (2, [0.25, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    _, fitted = whitening.fit(table, "embedding")
    fitted = fitted._replace(count=fitted.count * 10**9, sums=[s * 10**9 for s in fitted.sums])
    got = {r[0]: int(r[1]) for r in table.select("vec_id", fitted.apply(F.col("embedding"))["deviation"]).collect()}
    x = np.array([[math.floor(1024 * min(c, 1e6)) + 100_000 for c in v] for _, v in rows], object)
    steps = fitted.count * x - np.array(fitted.sums, object)
    assert got == {i: int((s * s).sum()) for i, s in enumerate(steps)}


def test_nothing_to_whiten(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fit(none, "embedding")[1] is None
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    found, fitted = whitening.fit(same, "embedding")
    assert found.count() == 5 and fitted.explained == []
