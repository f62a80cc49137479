"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import checkpoint

#: Edges that one task takes from step to step; fewer tasks leave fewer small files.
EDGES_PER_TASK = 200_000


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that an edge of ``edges(a, b)`` joins to another.

    The root is the smallest node reachable.

    Alternates two steps that hang nodes on ever smaller neighbours until every
    component is a star around its smallest node.  Each step is a minimum per node
    and a join, so a node with very many neighbours is never gathered in one place,
    and the number of steps grows with the logarithm of the longest path.  Edges may
    repeat; those with a null end or with twice the same end are ignored.
    """
    pairs = edges.where("a IS NOT NULL AND b IS NOT NULL")
    star = checkpoint(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        moved = star.where("a > b")
        state = moved.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return star.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        before = state
        both = moved.union(moved.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        hung = hung.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        roots = hung.select("b", "b")
        star = checkpoint(hung.union(roots).distinct().coalesce(1 + state[0] // EDGES_PER_TASK))
