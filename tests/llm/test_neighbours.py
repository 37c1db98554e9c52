"""Recall and exact scores against brute force, and odd vectors."""

import numpy as np
import pytest

from quarry.llm import neighbours


def brute_force(ids, x, queries, k):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = x @ x[ids.index(q)]
        order = sorted((-round(s, 12), i) for s, i in zip(scores, ids) if i != q)
        out[q] = [i for _, i in order[:k]]
    return out


@pytest.mark.parametrize("shelf", [20_000, 300])
def test_recall_and_order(spark, monkeypatch, shelf):
    monkeypatch.setattr(neighbours, "LEAF", 40)
    monkeypatch.setattr(neighbours, "_CHUNK", shelf)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 16))[rng.integers(0, 30, 2500)] + 0.5 * rng.normal(size=(2500, 16))
    x[1000:1300] = x[50]  # one very common vector
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    true = brute_force(list(range(2500)), x, range(0, 2500, 50), 5)
    assert set(found) == set(true)
    assert np.mean([len({r.vec_id for r in found[q]} & set(true[q])) / 5 for q in true]) > 0.93
    assert [r.vec_id for r in found[50]] == [1000, 1001, 1002, 1003, 1004] == true[50]
    for q, rows in found.items():
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        for r in rows:
            a, b = x[q], x[r.vec_id]
            assert abs(r.score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_queries_of_one_shelf_are_split(spark):
    routed = spark.range(1000).selectExpr("id AS query_id", "array(1D) AS q", "3L AS shelf", "array(5L) AS leaves", "-2D AS bound")
    filed = spark.range(300).selectExpr("3L AS shelf", "5L AS leaf", "array(double(id)) AS v", "array(id) AS ids")
    queries, vectors = neighbours._dealt(routed, filed, 100)
    group = ["shelf", "chunk", "block"]
    assert max(r["count"] for side in (queries, vectors) for r in side.groupBy(group).count().collect()) < 200
    met = queries.join(vectors, group).select("query_id", "ids")
    assert met.count() == met.distinct().count() == 300_000


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [inf, 0.0]), (7, [-1.0, 0.0]), (None, [1.0, 0.0]), (0, [1.0, 0.0]), (100, [0.0, 0.0]), (8, [])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, leaf int")
    found = neighbours.search(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 7)]
    assert neighbours.search(df.limit(0), df.limit(0)).count() == 0
