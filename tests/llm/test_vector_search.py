"""The vector search returns exactly what scoring all pairs returns."""

from __future__ import annotations

import math

import numpy as np

from churnscope.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, row string"


def plain_search(rows, k):
    usable = [(i, np.array([math.floor(64 * float(np.float32(x))) for x in v], object)) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (query, q) in enumerate(usable):
        if query % 20 == 0:
            best = sorted((-int(q @ v), i) for b, (i, v) in enumerate(usable) if a != b and len(v) == len(q))[:k]
            out += [(query, n + 1, i, min(-s, 2**63 - 1)) for n, (s, i) in enumerate(best)]
    return sorted(out)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 150)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=40).astype(np.float32).tolist(), "x") for i in range(500)]
    rows += [(500 + i, rows[20][1], "x") for i in range(60)] + rows[40:41] * 2  # ties and repeated rows
    rows += [(600, None, "x"), (620, [], "x"), (640, [1.0, None], "x"), (660, [math.nan, 1.0], "x"), (680, [math.inf, 1.0], "x"), (None, [1.0], "x")]
    rows += [(700, [2.0, 1.0], "x"), (701, [-3.0, 1.0], "x"), (720, [1e8, 1.0, 3.0], "x"), (721, [1e8, 1.0, 2.0], "x")]
    found = vector_search.top_inner_products(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", k=7).collect()
    assert sorted(map(tuple, found)) == plain_search(rows, 7)


def test_most_candidates_are_dropped_early():
    rng = np.random.default_rng(4)
    stored = np.floor(64 * rng.normal(size=(64, 4000)) / 8)
    tails = np.sqrt(np.cumsum((stored**2)[::-1], axis=0)[::-1][:: vector_search.STEP])
    kept = []
    for query in np.floor(64 * rng.normal(size=(20, 64)) / 8):
        near, scores = vector_search.scores_in_block(query, stored, tails, 21)
        best = np.argsort(-(query @ stored), kind="stable")[:21]
        assert set(best) <= set(near) and (scores == query @ stored[:, near]).all()
        kept.append(len(near))
    assert np.mean(kept) < 0.25 * 4000


def test_empty_table(spark):
    assert vector_search.top_inner_products(spark.createDataFrame([], SCHEMA), "true").collect() == []
