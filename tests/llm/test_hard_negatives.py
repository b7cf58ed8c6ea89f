"""Hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from tipscope.llm import hard_negatives as H

VECTORS = "vec_id long, embedding array<double>, label int"


def _expected(ids, x, labels, anchors):
    found = set()
    for a in anchors:
        scores = x @ x[a]
        order = sorted((k for k in range(len(ids)) if k != a), key=lambda k: (-scores[k], ids[k]))
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            near = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]][:3]
            found |= {(ids[a], ids[p], r, ids[n], scores[p], scores[n]) for r, n in enumerate(near, 1)}
    return found


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        places = H.hilbert_positions(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 64)
    draw = np.random.default_rng(6)
    # Tight clusters with ties and copies, so that blocks differ and most can be left unread.
    values = (10 * draw.normal(size=(12, 10)))[draw.integers(0, 12, 900)] + draw.normal(size=(900, 10)).round()
    values[300:600] = values[0]
    labels = draw.integers(0, 3, 900)
    table = spark.createDataFrame([(k, v.tolist(), int(c)) for k, (v, c) in enumerate(zip(values, labels))], VECTORS)
    table = table.withColumn("score", F.lit("x")).withColumn("values", F.lit("x"))
    found = H.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(values * 256).astype(int)
    assert len(found) > 100 and {tuple(r) for r in found} == _expected(list(range(900)), whole, labels, range(0, 900, 50))


def test_far_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 50)
    rows = [(k, [100.0 * (k % 4 == c) for c in range(4)], k // 4 % 2) for k in range(800)]
    vectors = H.integer_vectors(spark.createDataFrame(rows, VECTORS), 1).selectExpr("vec_id", "vec_id div 4 % 2 label", "values", "vec_id < 8 is_anchor")
    blocks = H._blocks(vectors.coalesce(1))
    anchors = H._first_look(blocks, 5)
    wanted = H._choose_blocks(blocks, anchors, True)
    assert wanted.select("block").distinct().count() <= blocks.count()
    assert sum(len(r.ids) // 8 for r in wanted.collect()) < blocks.count() * 8 / 2


def test_odd_rows_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.8, 0.1], 2), (3, [0.8, 0.1], None), (4, None, 2), (5, [0.8, None], 2), (6, [float("inf"), 0.0], 2), (7, [], 2), (8, [0.8], 2), (None, [0.8, 0.1], 2), (9, [-1.0, 0.0], 2)]
    table = spark.createDataFrame(rows, VECTORS)
    found = H.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    assert [tuple(r)[:4] for r in found] == [(0, 1, 1, 2)]
    assert H.hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
