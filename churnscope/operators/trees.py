"""Random forest and boosted trees for a binary label, grown level by level from histograms.

The features are cut into at most 32 bins once, so a row takes about 60 bytes.  Each pass adds
up, inside every partition with NumPy, how many rows of each open node fall into each bin, and
Spark sums these histograms.  Their size depends on the trees, never on the rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import sigmoid

# Executors may not have this package installed: ship this module's code with
# the Python functions that Spark runs in tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
BLOCK_ROWS = 65_536
#: Values that stand for a block of sorted ones; ranks of the bins' ends are off by less than one part in this.
RANKS = 256
#: Boosting starts again from the stored rows after this many trees, so that a lost partition is soon rebuilt.
REBUILD_TREES = 10
#: Histograms of more partitions than this are summed in tasks before the driver adds them up.
DIRECT_SUMS = 64


@dataclass
class TreeModel:
    """Trees as arrays ``[tree, node]``; the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    Values up to ``threshold`` of ``feature`` go to the first child; a leaf has feature -1.
    The margin of a row is the sum of its leaves' values.  ``importances`` are each tree's gains by feature.
    """

    boosted: bool
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    importances: np.ndarray

    def margin(self, columns: list[Column]) -> Column:
        feature, threshold, value = self.feature, self.threshold, self.value

        @F.pandas_udf("double")
        def total(rows: pd.Series) -> pd.Series:
            x = np.ascontiguousarray(np.stack(rows.to_numpy()).T) if len(rows) else np.empty((1, 0))
            return pd.Series(_leaf_sums(x, feature, threshold, value))

        return total(F.array(*[c.cast("double") for c in columns]))

    def probability(self, margin: Column) -> Column:
        return sigmoid(2 * margin) if self.boosted else margin / len(self.feature)

    def feature_importances(self) -> np.ndarray:
        """Each feature's share of the gains; all trees of a forest count the same."""
        gains = self.importances
        if not self.boosted:
            gains = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
        return gains.sum(axis=0) / max(gains.sum(), 1e-300)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per node of the trees, and the importances, to a new folder."""
        tree, node = np.nonzero(~np.isnan(self.value))
        at = (tree, node)
        nodes = {"tree": tree, "node": node, "feature": self.feature[at].astype(int), "threshold": self.threshold[at], "value": self.value[at]}
        schema = "tree long, node long, feature long, threshold double, value double"
        spark.createDataFrame(pd.DataFrame(nodes), schema).coalesce(1).write.parquet(f"{path}/nodes")
        about = [(self.boosted, *self.feature.shape, self.importances.tolist())]
        spark.createDataFrame(about, "boosted boolean, trees int, width int, importances array<array<double>>").coalesce(1).write.parquet(f"{path}/about")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TreeModel:
        about = spark.read.parquet(f"{path}/about").first()
        model = _seedlings(about.boosted, about.trees, about.width, len(about.importances[0]))
        model.importances[:] = about.importances
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        at = (nodes["tree"].to_numpy(), nodes["node"].to_numpy())
        model.feature[at], model.threshold[at], model.value[at] = nodes["feature"], nodes["threshold"], nodes["value"]
        return model


def _seedlings(boosted: bool, trees: int, width: int, features: int) -> TreeModel:
    """Trees without nodes yet: missing nodes have no value."""
    shape = (trees, width)
    return TreeModel(boosted, np.full(shape, -1, np.int16), np.zeros(shape), np.full(shape, np.nan), np.zeros((trees, features)))


def _descend(x: np.ndarray, feature: np.ndarray, limit: np.ndarray, steps: int, rows: np.ndarray) -> np.ndarray:
    """The node that each of ``rows`` reaches in one tree; ``x`` holds a row's values in a column."""
    node = np.zeros(len(rows), np.int64)
    flat, starts = x.ravel(), np.maximum(feature, 0).astype(np.int64) * x.shape[1]
    inner = feature >= 0
    for _ in range(steps):
        further = 2 * node + 1 + (flat.take(starts.take(node) + rows) > limit.take(node))
        node = np.where(inner.take(node), further, node)
    return node


def _leaf_sums(x: np.ndarray, feature: np.ndarray, limit: np.ndarray, value: np.ndarray) -> np.ndarray:
    rows, steps = np.arange(x.shape[1]), int(np.log2(feature.shape[1] + 1)) - 1
    found = np.zeros(len(rows))
    for f, t, v in zip(feature, limit, value, strict=True):
        found += v[_descend(x, f, t, steps, rows)]
    return found


# --------------------------------------------------------------------------- binned rows


def _joined(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The arrays of ``parts`` joined along their last axis, the rows, to blocks of about ``BLOCK_ROWS``."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part[0].shape[-1]
        if size >= BLOCK_ROWS:
            yield tuple(np.concatenate(p, axis=-1) for p in zip(*held, strict=True))
            held, size = [], 0
    if held:
        yield tuple(np.concatenate(p, axis=-1) for p in zip(*held, strict=True))


def _bin_ends(data: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Up to 31 values of each feature that end its bins; the last bin is open.

    Every block of rows gives evenly spaced ones of its sorted values, smallest and largest included.
    """

    def ranks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (x,) in _joined((rows.to_numpy(float).T,) for rows in batches if len(rows)):
            values = np.sort(x, axis=1)[:, np.linspace(0, x.shape[1] - 1, RANKS).round().astype(int)]
            yield pd.DataFrame({"feature": np.arange(len(x)), "rows": x.shape[1], "ranked": list(values)})

    def ends(found: pd.DataFrame) -> pd.DataFrame:
        values, weights = np.concatenate(found["ranked"].to_list()), np.repeat(found["rows"].to_numpy(float), RANKS)
        order = values.argsort()
        below = weights[order].cumsum()
        picked = order[np.searchsorted(below, np.linspace(0, 1, BINS) * below[-1])]
        return pd.DataFrame({"feature": found["feature"].iloc[:1], "ends": [np.unique(values[picked])[:-1]]})

    blocks = data.select(*features).mapInPandas(ranks, "feature long, rows long, ranked array<double>")
    found = blocks.groupBy("feature").applyInPandas(ends, "feature long, ends array<double>").collect()
    return [np.array(r.ends, float) for r in sorted(found)]


def _binned(data: DataFrame, features: list[str], ends: list[np.ndarray]) -> RDD:
    """The rows as blocks ``(bins, label, key)``, spread over the cores; a column of ``bins`` is a row."""
    spark = data.sparkSession

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in filter(len, batches):
            bins = np.stack([np.searchsorted(e, rows[c].to_numpy()) for c, e in zip(features, ends, strict=True)]).astype(np.uint8)
            label, key = rows["label"].to_numpy(np.uint8), rows["_key"].to_numpy(np.int64)
            yield pd.DataFrame({"bins": [bins.tobytes()], "label": [label.tobytes()], "key": [key.tobytes()]})

    def read(r) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        label = np.frombuffer(r.label, np.uint8)
        return np.frombuffer(r.bins, np.uint8).reshape(-1, len(label)), label, np.frombuffer(r.key, np.uint64)

    small = data.select(*features, "label", "_key").mapInPandas(cut, "bins binary, label binary, key binary")
    # Every pass is a job: few rows need few tasks.
    parts = min(spark.sparkContext.defaultParallelism, -(-data.count() // BLOCK_ROWS))
    return small.repartition(parts).rdd.map(read).mapPartitions(_joined).persist(StorageLevel.MEMORY_AND_DISK)


def _keyed(train: DataFrame, features: list[str]) -> DataFrame:
    return train.select(*[F.col(c).cast("double").alias(c) for c in features], "label", F.xxhash64(*train.columns).alias("_key"))


# --------------------------------------------------------------------------- splits


def _best_splits(n: np.ndarray, s: np.ndarray) -> dict[str, np.ndarray]:
    """The best split of each node from the weights ``n`` and weighted targets ``s``, ``[node, feature, bin]``.

    It lowers the squared error of the mean target most, which for a binary target is the Gini impurity.
    """
    left_n, left_s = n.cumsum(axis=2), s.cumsum(axis=2)
    all_n, all_s = left_n[:, :, -1:], left_s[:, :, -1:]
    right_n, right_s = all_n - left_n, all_s - left_s
    # Weights are sums in floating point: what is left of a whole may differ from 0.
    allowed = (left_n > 1e-9 * all_n) & (right_n > 1e-9 * all_n)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(allowed, left_s**2 / left_n + right_s**2 / right_n - all_s**2 / all_n, 0.0)
        flat = gain.reshape(len(gain), -1)
        best = flat.argmax(axis=1)
        at = (np.arange(len(gain)), *np.unravel_index(best, gain.shape[1:]))
        found = {"column": at[1], "bin": at[2], "gain": flat[at[0], best], "value": all_s[:, 0, 0] / all_n[:, 0, 0]}
        found |= {"left": left_s[at] / left_n[at], "right": right_s[at] / right_n[at]}
    # Smaller gains are rounding errors of pure nodes.
    found["gain"] = np.where(found["gain"] > 1e-9 * all_n[:, 0, 0], found["gain"], 0.0)
    return found


def _grow(model: TreeModel, splits: np.ndarray, ends: list[np.ndarray], tree: int, nodes: np.ndarray, feature: np.ndarray, found: dict) -> np.ndarray:
    """Enter the best splits of ``nodes`` by ``feature`` into the model, their bins into ``splits``, and return the children."""
    model.value[tree, nodes] = found["value"]
    good = found["gain"] > 0
    nodes, feature, cut = nodes[good], feature[good], found["bin"][good]
    model.feature[tree, nodes], splits[tree, nodes] = feature, cut
    model.threshold[tree, nodes] = [ends[f][b] for f, b in zip(feature, cut, strict=True)]
    model.value[tree, 2 * nodes + 1], model.value[tree, 2 * nodes + 2] = found["left"][good], found["right"][good]
    np.add.at(model.importances[tree], feature, found["gain"][good])
    return np.sort(np.concatenate([2 * nodes + 1, 2 * nodes + 2]))


# --------------------------------------------------------------------------- random forest

# How often a row is drawn, by 16 random bits: the Poisson distribution with mean 1.
_DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _draws(key: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in the tree's bootstrap sample; it depends on the row alone, not on its place."""
    step = np.uint64((0x9E3779B97F4A7C15 * (seed * 100_003 + tree + 1)) % (1 << 64))
    x = (key + step) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return _DRAWS.take((x >> np.uint64(48)).astype(np.int64))


def fit_forest(train: DataFrame, features: list[str], class_weights: tuple[float, float], trees: int, depth: int, seed: int) -> TreeModel:
    """A forest of bootstrapped trees; each node chooses among a random ``sqrt`` of the features."""
    data, width = _keyed(train, features), int(np.ceil(np.sqrt(len(features))))
    ends = _bin_ends(data, features)
    blocks = _binned(data, features, ends)
    model = _seedlings(False, trees, 2 ** (depth + 1) - 1, len(features))
    splits = np.zeros(model.feature.shape, np.uint8)
    rng = np.random.default_rng(seed)
    open_nodes = {t: np.zeros(1, np.int64) for t in range(trees)}
    for level in range(depth):
        chosen = {t: rng.random((len(n), len(features))).argsort(axis=1)[:, :width].astype(np.uint8) for t, n in open_nodes.items()}
        best = _forest_splits(blocks, model.feature, splits, level, open_nodes, chosen, class_weights, seed)
        for t, found in best.items():
            nodes, feature = open_nodes[t], chosen[t][np.arange(len(found["column"])), found["column"]].astype(np.int64)
            open_nodes[t] = _grow(model, splits, ends, t, nodes, feature, found)
        open_nodes = {t: n for t, n in open_nodes.items() if len(n)}
        if not open_nodes:
            break
    blocks.unpersist()
    return model


def _forest_splits(blocks: RDD, feature, splits, level: int, open_nodes: dict, chosen: dict, class_weights, seed: int) -> dict[int, dict]:
    """The best split of every open node, by tree.  Spark sums each tree's histograms in one task."""

    def histograms(rows):
        sums = {}
        for bins, label, key in rows:
            flat, size = bins.ravel(), bins.shape[1]
            for t, nodes in open_nodes.items():
                drawn = _draws(key, t, seed)
                at = np.flatnonzero(drawn)
                slot = np.full(feature.shape[1], -1)
                slot[nodes] = np.arange(len(nodes))
                slot = slot.take(_descend(bins, feature[t], splits[t], level, at))
                at, slot = at[slot >= 0], slot[slot >= 0]
                # Cells are numbered by node, chosen feature, bin and label.
                k = chosen[t].shape[1]
                cells = flat.take((chosen[t].astype(np.int64) * size).take(slot, axis=0) + at[:, None]).astype(np.int64)
                cells = (slot[:, None] * k + np.arange(k)) * (2 * BINS) + 2 * cells + label[at][:, None]
                found = np.bincount(cells.ravel(), np.repeat(drawn[at], k), len(nodes) * k * BINS * 2).astype(np.int32)
                sums[t] = sums[t] + found if t in sums else found
        yield from sums.items()

    def splits_of(item):
        tree, counts = item
        counts = counts.reshape(len(open_nodes[tree]), -1, BINS, 2)
        ones = counts[..., 1] * class_weights[1]
        return tree, _best_splits(counts[..., 0] * class_weights[0] + ones, ones)

    sums = blocks.mapPartitions(histograms).reduceByKey(lambda a, b: np.add(a, b, dtype=np.int64), min(len(open_nodes), blocks.getNumPartitions()))
    return dict(sums.map(splits_of).collect())


# --------------------------------------------------------------------------- boosting


def fit_boosting(train: DataFrame, features: list[str], trees: int, depth: int, rate: float) -> TreeModel:
    """Trees that follow the gradient of the log loss; the first one counts fully, later ones by ``rate``."""
    data = _keyed(train, features)
    ends = _bin_ends(data, features)
    blocks = _binned(data, features, ends)
    model = _seedlings(True, trees, 2 ** (depth + 1) - 1, len(features))
    splits = np.zeros(model.feature.shape, np.uint8)
    # Rows with their margin and the gradient that the next tree is fitted to.
    rows = blocks.map(lambda b: (b[0], b[1], np.zeros(len(b[1])), b[1] * 2.0 - 1.0)).persist(StorageLevel.MEMORY_AND_DISK)
    before = rows
    for t in range(trees):
        nodes = np.zeros(1, np.int64)
        for level in range(depth):
            n, s = _level_sums(rows, model.feature[t], splits[t], level)
            at = nodes - (2**level - 1)
            found = _best_splits(n[at], s[at])
            nodes = _grow(model, splits, ends, t, nodes, found["column"], found)
            if not len(nodes):
                break
        if t:
            model.value[t] *= rate
        again = (t + 1) % REBUILD_TREES == 0
        since = slice(0 if again else t, t + 1)
        # The next tree's first pass stores these rows; those before them are needed until then.
        before.unpersist()
        before, rows = rows, _boosted(blocks if again else rows, model.feature[since], splits[since], model.value[since])
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    for stored in (before, rows, blocks):
        stored.unpersist()
    return model


def _boosted(rows: RDD, feature: np.ndarray, splits: np.ndarray, value: np.ndarray) -> RDD:
    """The rows after more trees.  Blocks without a margin yet start from 0."""

    def add(block):
        bins, label, margin = block[0], block[1], block[2] if len(block) == 4 else 0.0
        margin = margin + _leaf_sums(bins, feature, splits, value)
        y = label * 2.0 - 1.0
        return bins, label, margin, 4 * y / (1 + np.exp(2 * y * margin))

    return rows.map(add)


def _level_sums(rows: RDD, feature: np.ndarray, splits: np.ndarray, level: int) -> np.ndarray:
    """Rows and summed gradients ``[2, node, feature, bin]`` of one level's nodes."""
    width = 2**level

    def histograms(blocks):
        sums = 0.0
        for bins, _, _, gradient in blocks:
            node = _descend(bins, feature, splits, level, np.arange(bins.shape[1])) - (width - 1)
            # Rows of leaves higher up share a place behind the nodes.
            place, size = np.where(node < 0, width, node) * BINS, (width + 1) * BINS
            cells = [place + b for b in bins]
            counts = np.stack([[np.bincount(c, minlength=size) for c in cells], [np.bincount(c, gradient, size) for c in cells]])
            sums = sums + counts[:, :, : width * BINS]
        if not np.isscalar(sums):
            yield sums

    found = rows.mapPartitions(histograms).treeReduce(np.add, 1 if rows.getNumPartitions() <= DIRECT_SUMS else 2)
    return found.reshape(2, len(found[0]), width, BINS).swapaxes(1, 2)
