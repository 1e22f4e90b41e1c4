"""Recall against all distances, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from routeflow.llm.neighbours import chi_square, nearest_neighbours


def brute(rows, own, query, k=10):
    far = sorted({(float(np.sqrt(((np.array(v) - query) ** 2).sum())), i) for i, v in rows if i != own})
    return far[:k]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 24))
    data = (centres[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 24))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    frame = spark.createDataFrame([(*r, 1.5, 3) for r in rows], "vec_id long, embedding array<float>, score double, query int")
    got = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    assert len(got) == 30
    hits = 0
    for own, found in got.items():
        right = brute(rows, own, np.array(rows[own][1]))
        assert [f[0] for f in sorted(found)] == list(range(1, 11))
        true = {i for _, i in right}
        hits += sum(f[2] in true for f in found)
        for _, score, i in found:
            assert score == float(np.sqrt(((np.array(rows[i][1]) - np.array(rows[own][1])) ** 2).sum()))
    assert hits / 300 >= 0.95


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(100, [1.0, 0.0]), (100, [1.0, 0.0]), (7, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]),
            (6, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (10, [1.0, 1.0, 1.0]), (None, [1.0, 0.1]), (11, [2.0, 0.0]),
            (200, None), (300, []), (11, [2.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_neighbours(frame, F.col("vec_id") % 100 == 0).orderBy("rank").collect()]
    assert got == [(100, 1, 3, 0.0), (100, 2, 7, 0.0), (100, 3, 11, 1.0)]
    assert nearest_neighbours(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_chi_square_law():
    draws = (np.random.default_rng(1).normal(size=(200_000, 8)) ** 2).sum(1)
    for x in (3.0, 8.0, 20.0):
        assert abs((draws < x).mean() - chi_square(x)) < 0.01
