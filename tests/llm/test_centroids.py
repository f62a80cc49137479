"""Clusters equal those of measuring every distance, in exact integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq

from churnscope.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, k, rounds, dimensions):
    """The same by Python integers and all distances."""
    kept = [
        (i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    points = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p, strict=True)), n) for n, p in enumerate(points))

    for _ in range(rounds):
        groups = [[] for _ in points]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        points = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else p for g, p in zip(groups, points, strict=True)]
    return sorted((i, n, d) for i, v in kept for d, n in [nearest(v)]), points


def test_clusters_equal_those_of_all_distances(spark):
    rng = np.random.default_rng(7)
    rows = [(i, (rng.normal(size=8) + 0.5 * (i % 5)).tolist(), "x") for i in range(700)]
    rows += [(1000 + i, rows[3][1], "x") for i in range(40)]  # copies, so ties between equal centroids
    rows += [(2000 + i, [float(i % 2)] * 8, "x") for i in range(40)]
    odd = [(1, None, "x"), (2, [], "x"), (3, [1.0] * 7, "x"), (4, [1.0] * 7 + [None], "x"), (5, [math.nan] * 8, "x"), (6, [math.inf] * 8, "x")]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    for rounds in (0, 3):
        found, points = centroids.cluster_vectors(frame, k=16, rounds=rounds, dimensions=8)
        expected, expected_points = plain_clusters(rows + odd, 16, rounds, 8)
        assert points.tolist() == expected_points
        assert sorted(map(tuple, found.collect())) == expected


def test_bounds_spare_most_distances_and_lose_none():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-60, 60, (3000, 16)) + rng.integers(-200, 200, (3000, 1))
    points = vectors[:64].copy()
    points[40] = points[3]
    cluster, distance, measured = centroids.Centroids(points).nearest(vectors)
    every = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    assert cluster.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()
    assert measured < every.size / 3


def test_few_vectors_large_ones_and_none(spark):
    rows = [(1, [1e300, -1e300], "x"), (1, [1e300, -1e300], "x"), (None, [0.0, 0.0], "x")]
    found, points = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2)
    assert len(points) == 3 and [r.distance for r in found.collect()] == [0, 0, 0]
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA))[0].collect() == []


def test_sums_and_checksums_of_the_whole_table(spark, data_root):
    rows = pq.read_table(f"{data_root}/odd/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    expected, points = plain_clusters([(r["vec_id"], r["embedding"]) for r in rows], 16, 3, 64)
    sums = [sum(d for _, n, d in expected if n == i) for i in range(16)]
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    found = centroids.embedding_clusters(spark, f"{data_root}/odd").collect()
    assert sorted(map(tuple, found)) == [(i, n, d, sums[n], sum(sums), digest[n]) for i, n, d in expected]
