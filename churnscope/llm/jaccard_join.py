"""Link documents whose sets of word shingles are nearly equal, and group the linked ones.

Multiple-global-order filtering.  If two sets have a Jaccard similarity of at least
``t``, then under any order of all shingles they share one of their first
``n - ceil(t * n) + 1`` shingles.  The first order puts a hashed share of the shingles
first and among them the rarest, so documents meet only over rare text.  Documents
that meet form candidate groups.  Within a group, a pair must also share a prefix
shingle under each of several random orders before its whole sets are compared.

Equal sets are folded into one first, and large groups are compared block by block, so
copies never multiply into pairs.  No filter loses a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.graph import components
from churnscope.llm.words import mix, shingle_sets, slices
from churnscope.session import checkpoint

#: Seeds of the random orders that a pair must pass besides the rarest-first order.
ORDER_SEEDS = (0x0, 0x5851F42D4C957F2D, 0x14057B7EF767814F)
#: Documents and shingles in one block of a candidate group.
BLOCK_DOCUMENTS = 2000
BLOCK_SHINGLES = 1_000_000


def prefix_length(n: int, percent: int) -> int:
    """How many first shingles of ``n`` two sets must look at to find a common one."""
    return n - -(-percent * n // 100) + 1


def _signatures(size: int, percent: int):
    """Per text: set size, a 128-bit signature of the set, and the shingles that may open a prefix."""
    share = min(1.0, 1.6 * (100 - percent) / 100)
    below = np.uint64(min(int(share * 2**64), 2**64 - 1))
    salts = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column(1), size)
                first = [s[: max(int(np.searchsorted(s, below)), prefix_length(len(s), percent))] if len(s) else s for s in sets]
                marks = np.array([mix(s ^ salts[:, None]).sum(axis=1, dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                ends = np.cumsum([0] + [len(s) for s in first]).astype(np.int32)
                flat = pa.array(np.concatenate(first).view(np.int64))
                columns = [
                    part.column(0),
                    part.column(2),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(marks[:, 0]),
                    pa.array(marks[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), flat),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_id", "n_shingles", "mark_a", "mark_b", "first"])

    return run


def _whole_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(part.column(0), size)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(sets, pa.binary())], ["node", "places", "shingles"])

    return run


def spanning_links(sets: list[np.ndarray], blocks: np.ndarray, lower: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets joined by similar pairs, within one block or across two.

    Pairs of two ``lower`` sets, and those that earlier links already join, are skipped.
    """
    across = blocks.min() != blocks.max()
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(np.append(0, sizes))
    local = [flat[a:b] for a, b in zip(ends, ends[1:], strict=False)]
    orders = []
    for seed in ORDER_SEEDS:
        prefixes = []
        for s, own in zip(sets, local, strict=True):
            p = prefix_length(len(s), percent)
            prefixes.append(own[np.argpartition(mix(s ^ np.uint64(seed)), p - 1)[:p]])
        orders.append((prefixes, np.concatenate(prefixes), np.cumsum([0] + [len(x) for x in prefixes[:-1]])))
    mark = np.zeros(int(flat.max()) + 1, bool)
    root = np.arange(len(sets))
    links = []
    for a in range(len(sets) - 1):
        near = (100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a])) & (root != root[a])
        near[: a + 1] = False
        if lower[a]:
            near &= ~lower
        if across:
            near &= blocks != blocks[a]
        for prefixes, together, begins in orders:
            if not near.any():
                break
            mark[prefixes[a]] = True
            near &= np.logical_or.reduceat(mark[together], begins)
            mark[prefixes[a]] = False
        mark[local[a]] = True
        for b in np.flatnonzero(near):
            if root[a] != root[b]:
                common = int(np.count_nonzero(mark[local[b]]))
                if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                    links.append((a, int(b)))
                    root[root == root[b]] = root[a]
        mark[local[a]] = False
    return links


def _verify(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        nodes = rows["node"].to_numpy()
        found = []
        if len(rows) > 1:
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            found = spanning_links(sets, rows["block"].to_numpy(), rows["lower"].to_numpy(), percent)
        return pd.DataFrame({"a": [nodes[a] for a, _ in found], "b": [nodes[b] for _, b in found]}, dtype="int64")

    return run


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents joined by chains of links.

    Two documents link when ``100 * common >= percent * union`` of their distinct
    ``size``-word shingles; A-Z count as a-z.  A text with fewer words is one shingle; a
    text without words, or null, has none and links with nothing.  Returns one row per
    input row: ``doc_id``, ``text_id`` (a hash of the text), ``n_shingles``, ``first_id``
    and ``first_text_id`` (the smallest id of the group and that row's text hash), and
    ``component_id`` (equal to ``first_id``).  Rows that repeat an id are documents of
    their own.  Other columns are not read.  An empty table gives no rows.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_id"))
    signed = docs.mapInArrow(
        _signatures(size, percent),
        "doc_id long, text_id long, n_shingles long, mark_a long, mark_b long, first array<long>",
    )
    marks = ["mark_a", "mark_b"]
    sets = checkpoint(
        signed.where("n_shingles > 0")
        .groupBy(*marks, "n_shingles")
        .agg(F.min(F.struct("doc_id", "text_id")).alias("copy"), F.first("first").alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    # Each set's prefix under the rarest-first order, without the shingles that no other set has.
    tokens = sets.select("node", "n_shingles", F.size("first").alias("had"), F.explode("first").alias("token"))
    counts = tokens.groupBy("token").count().where("count > 1")
    by_rarity = Window.partitionBy("node")
    prefix = F.expr(f"n_shingles - ceil({percent} * n_shingles / 100) + 1")
    opening = checkpoint(
        tokens.join(counts, "token")
        .withColumn("shared", F.count("*").over(by_rarity))
        .withColumn("place", F.row_number().over(by_rarity.orderBy("count", "token")) + F.col("had") - F.col("shared"))
        .where(F.col("place") <= prefix)
        .select("node", "token", F.floor(F.log("n_shingles") / (1.0001 * math.log(100 / percent))).alias("band"))
    )
    # Similar sets lie in the same size band or in neighbouring ones.  Candidate groups are
    # formed per band and its lower neighbour, so chains of ever longer texts do not join up.
    opening = opening.select("*", F.explode(F.array("band", F.col("band") + 1)).alias("upper")).select(
        "node", "band", "upper", F.xxhash64("node", "upper").alias("a"), F.xxhash64("token", "upper").alias("meeting")
    )
    hubs = opening.groupBy("meeting").agg(F.min("a").alias("b"), F.count("*").alias("count")).where("count > 1")
    groups = components(opening.join(hubs, "meeting").select("a", "b").distinct())

    seats = opening.select(F.col("a").alias("node"), F.col("node").alias("set"), "band", "upper").distinct()
    members = checkpoint(
        groups.join(seats, "node")
        .select("root", "band", "upper", F.col("set").alias("node"))
        .join(sets.select("node", "copy", "n_shingles"), "node")
    )
    blocks = (
        members.groupBy("root")
        .agg(
            F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
            F.max(F.col("band") == F.col("upper")).alias("new_pairs"),
        )
        .where("new_pairs")  # pairs within the lower band are compared in that band's own group
    )
    keys = F.expr("transform(sequence(0, blocks - 1), x -> struct(root, least(x, block) AS i, greatest(x, block) AS j))")
    placed = (
        members.join(blocks, "root")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .select("node", "copy", F.struct("block", (F.col("band") < F.col("upper")).alias("lower"), keys.alias("keys")).alias("place"))
    )
    wanted = placed.groupBy("node", "copy").agg(F.collect_list("place").alias("places"))  # at most two
    same_row = docs["doc_id"].eqNullSafe(wanted["copy.doc_id"]) & (docs["text_id"] == wanted["copy.text_id"])
    whole = docs.join(wanted, same_row).select("text", "node", "places")
    compared = (
        whole.mapInArrow(_whole_sets(size), f"node long, places {wanted.schema['places'].dataType.simpleString()}, shingles binary")
        .select("node", "shingles", F.explode("places").alias("place"))
        .select("node", "shingles", "place.block", "place.lower", F.explode("place.keys").alias("key"))
        .groupBy("key")
        .applyInPandas(_verify(percent), "a long, b long")
    )
    linked = components(compared)

    named = sets.select(*marks, "n_shingles", "node", "copy").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = named.groupBy("root").agg(F.min("copy").alias("leader"))
    named = named.join(firsts, "root").select(*marks, "n_shingles", "leader")
    return signed.drop("first").join(named, [*marks, "n_shingles"], "left").select(
        "doc_id",
        "text_id",
        "n_shingles",
        F.when(F.col("leader").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("first_id"),
        F.when(F.col("leader").isNull(), F.col("text_id")).otherwise(F.col("leader.text_id")).alias("first_text_id"),
    ).withColumn("component_id", F.col("first_id"))


def first_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` without those that a group's first document stands for.

    Texts without words are kept.  Rows equal in ``doc_id`` and ``text`` count as one
    document: all of them stay or none.
    """
    groups = similar_groups(documents, size, percent)
    copies = groups.where(
        ~(F.col("doc_id").eqNullSafe(F.col("first_id")) & F.col("text_id").eqNullSafe(F.col("first_text_id")))
    ).select(F.col("doc_id").alias("__id"), F.col("text_id").alias("__text_id")).distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text_id"))
    return documents.join(copies, same, "left_anti")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies (3 words, 90 %)."""
    groups = similar_groups(spark.read.parquet(f"{base_dir}/documents.parquet"), size=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")
