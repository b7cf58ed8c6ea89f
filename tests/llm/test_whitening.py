"""Whitening against NumPy, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipscope.llm.vector_search import integer_vectors
from tipscope.llm.whitening import whiten, whitened_vectors

VECTORS = "vec_id long, embedding array<double>"


def _expected(x, fitted):
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    spreads, axes = np.linalg.eigh(centred.T @ centred / n)
    axes = axes[:, ::-1][:, :4] / np.sqrt(spreads[::-1][:4])
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes, spreads[::-1] / spreads.sum()


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_numpy(spark, weigh_copies):
    draw = np.random.default_rng(5)
    values = draw.normal(size=(120, 6)) @ draw.normal(size=(6, 6))
    values[60:] = values[0]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(values)], VECTORS).withColumn("values", F.lit("x"))
    x = np.floor(values * 256).astype(np.int64)
    n, deviation, whitened, explained = _expected(x, x if weigh_copies else np.unique(x, axis=0))
    found = {r.vec_id: r for r in whiten(integer_vectors(rows, 256), weigh_copies=weigh_copies).collect()}
    assert len(found) == 120 and {r.n for r in found.values()} == {n}
    assert [int(found[k].deviation) for k in range(120)] == deviation.tolist()
    got = np.array([found[k].whitened for k in range(120)])
    assert np.abs(np.abs(got) - np.abs(whitened)).max() < 1e-8
    assert np.abs(np.sign(got / whitened).sum(axis=0)).tolist() == [120] * 4
    assert found[0].explained == pytest.approx(explained[:4].tolist())
    assert found[0].identity_error < 1e-9


def test_odd_vectors(spark, scratch):
    rows = [(1, None), (2, [1.0, None]), (3, [1.0, float("nan")]), (4, []), (5, [0.5, 0.25]), (5, [0.5, 0.25]), (6, [-0.0, 1.0]), (7, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows, VECTORS)
    found = whiten(integer_vectors(table, 256)).collect()
    # Two distinct pairs differ in one direction; the only triple differs from nothing.
    assert sorted((r.vec_id, r.n, len(r.whitened)) for r in found) == [(5, 2, 1), (5, 2, 1), (6, 2, 1), (7, 1, 0)]
    assert whiten(integer_vectors(table.limit(0), 256)).count() == 0
    big = spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 3.0])], VECTORS)
    assert all(abs(abs(r.whitened[0]) - 1) < 1e-9 for r in whiten(integer_vectors(big, 1)).collect())
    table.write.parquet(str(scratch / "embeddings.parquet"))
    digest = whitened_vectors(spark, str(scratch)).collect()
    assert sorted((r.vec_id, r.component) for r in digest) == [(5, 1), (5, 1), (6, 1)]
