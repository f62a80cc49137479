"""Cluster vectors around centroids, in whole numbers.

Equal-average equal-variance search: centroids are sorted by the mean of their components,
and a vector looks outward from its own mean.  Between a vector and a centroid of ``d``
components lie at least ``d * (difference of means)^2`` and, with the difference of their
deviations squared added, still a lower bound.  The first bound ends the search on a side,
the second skips a centroid; only the rest are measured, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import checkpoint

#: Scaled components are held within this size, so that squared distances fit 64 bits.
LARGEST = 1 << 25
#: Vectors searched together.
TOGETHER = 4096


class Centroids:
    """Centroids sorted by component sum, ready to be searched."""

    def __init__(self, points: np.ndarray):
        self.number = np.argsort(points.sum(axis=1), kind="stable")
        self.points = points[self.number]
        self.sums = self.points.sum(axis=1)
        self.deviations = deviations(self.points)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The nearest centroid of each vector (ties: the smaller number), its squared distance, and distances measured."""
        size, k = vectors.shape[1], len(self.sums)
        sums, spread = vectors.sum(axis=1), deviations(vectors)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), k)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        open_, measured = np.arange(len(vectors)), 0
        while len(open_):
            # The next centroid outward is the one whose mean is closer; beyond either end there is none.
            a, b, own = left[open_], right[open_], sums[open_]
            down = np.where(a >= 0, own - self.sums[a], np.inf)
            up = np.where(b < k, self.sums[np.minimum(b, k - 1)] - own, np.inf)
            gap = np.minimum(down, up)
            # A small allowance covers the rounding of bounds; distances themselves are exact.
            least = gap**2 / size * (1 - 1e-9)
            near = least <= best[open_]
            open_, take_left = open_[near], (down <= up)[near]
            at = np.where(take_left, left[open_], right[open_])
            left[open_] -= take_left
            right[open_] += ~take_left
            bound = least[near] + (spread[open_] - self.deviations[at]) ** 2 * (1 - 1e-6) - 1e-3
            close = bound <= best[open_]
            rows, at = open_[close], at[close]
            measured += len(rows)
            distance = ((vectors[rows] - self.points[at]) ** 2).sum(axis=1)
            number = self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[better]], cluster[rows[better]] = distance[better], number[better]
        return cluster, best, measured


def deviations(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector after its mean is taken off all components."""
    centred = vectors - vectors.mean(axis=1, keepdims=True)
    return np.sqrt((centred**2).sum(axis=1))


def whole_vectors(batch: pa.RecordBatch, dimensions: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and scaled vectors of a batch whose vectors all have the right length."""
    for at in range(0, batch.num_rows, TOGETHER):
        part = batch.slice(at, TOGETHER)
        flat = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
        yield part.column(0), np.clip(np.floor(scale * flat), -LARGEST, LARGEST).astype(np.int64)


def _assigned(rows: DataFrame, points: np.ndarray, scale: int) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every vector."""
    centroids, dimensions = Centroids(points), points.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in whole_vectors(batch, dimensions, scale):
                cluster, distance, _ = centroids.nearest(vectors)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(run, "vec_id long, cluster int, distance long")


def _moved(rows: DataFrame, points: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""
    centroids, (k, dimensions) = Centroids(points), points.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, vectors in whole_vectors(batch, dimensions, scale):
                cluster, _, _ = centroids.nearest(vectors)
                np.add.at(sums, cluster, vectors)
                counts += np.bincount(cluster, minlength=k)
        place = np.arange(k * dimensions)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()), pa.array(np.repeat(counts, dimensions))], ["place", "total", "n"])

    parts = rows.mapInArrow(run, "place long, total long, n long").groupBy("place")
    points = points.copy()
    for r in parts.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        if r.n:
            points[divmod(r.place, dimensions)] = int(r.total) // r.n
    return points


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and the centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are not read.  Components
    become ``floor(scale * x)``, held within ``LARGEST``.  Vectors that are null, have
    another number of components, or a null or non-finite one are left out.  The ``k``
    vectors whose ids hash lowest with ``seed`` are the first centroids; with fewer vectors
    there are fewer centroids.  In each round every vector goes to its nearest centroid (the
    smaller number on ties), and centroids move to the mean of their vectors.  Repeated rows
    and null ids take part like any others.  Without vectors the result is empty.

    Each round reads the vectors once and gathers one sum per centroid and task.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where((F.size("embedding") == dimensions) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vec_id", "embedding").limit(k).collect()
    if not first:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dimensions), np.int64)
    points = np.clip(np.floor(scale * np.array([r.embedding for r in first])), -LARGEST, LARGEST).astype(np.int64)
    for _ in range(rounds):
        points = _moved(rows, points, scale)
    return _assigned(rows, points, scale), points


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, with the squared distances summed by cluster and over all."""
    found, points = cluster_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    found = checkpoint(found)  # read for the sums and for the rows
    # One row per centroid, so at most 16.
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = spark.createDataFrame(
        [(i, int(sums.get(i, 0)), ",".join(map(str, p))) for i, p in enumerate(points.tolist())], "cluster int, cluster_inertia long, centroid string"
    )
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia",
        F.lit(int(sum(sums.values()))).cast("long").alias("inertia"), F.sha2("centroid", 256).alias("centroid_sha256"),
    )
