"""Exact search for the vectors with the largest inner products.

Columnar branch-and-bound: a block of candidates is stored dimension by dimension.
Scores build up over a few dimensions at a time.  What the remaining dimensions can
still add is at most the product of the remaining lengths.  The candidates that lead so
far are scored in full, which sets a bar; those that can no longer reach it are dropped,
and the next dimensions are read for the survivors alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.session import checkpoint

#: Candidates and queries that meet in one task.
CANDIDATES = 8192
QUERIES = 2048
#: Dimensions read between two rounds of dropping candidates.
STEP = 8
#: Candidates are dropped once no more than this share of them can still win.
WORTH_DROPPING = 0.8


def scores_in_block(query: np.ndarray, columns: np.ndarray, tails: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the candidates that may be among the query's ``k`` best, and their scores.

    ``columns`` has a row per dimension; ``tails[i]`` are the candidates' lengths from
    dimension ``i * STEP`` on.
    """
    alive, score = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    lengths = np.sqrt(np.cumsum((query**2)[::-1])[::-1])
    for i, at in enumerate(range(STEP, len(query) + STEP, STEP)):
        score += query[at - STEP : at] @ columns[:STEP]
        columns = columns[STEP:]  # the dimensions still to read
        if len(alive) <= k or at >= len(query):
            continue
        leaders = np.argpartition(score, -k)[-k:]
        bar = (score[leaders] + query[at:] @ columns[:, leaders]).min()
        keep = np.flatnonzero(score + lengths[at] * tails[i + 1][alive] * (1 + 1e-9) + 1e-6 >= bar)
        if len(keep) < WORTH_DROPPING * len(alive):
            alive, score, columns = alive[keep], score[keep], np.take(columns, keep, axis=1)
    return alive, score


def _search(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple] = []
        if len(queries) and len(candidates):
            asked = np.stack(queries["vector"].to_list())
            stored = np.ascontiguousarray(np.stack(candidates["vector"].to_list()).T)
            largest = [max(1.0, float(np.abs(x.astype(float)).max())) for x in (asked, stored)]
            whole = largest[0] * largest[1] * len(stored) >= 2**52
            if not whole:
                asked, stored = asked.astype(float), stored.astype(float)
                squares = np.cumsum((stored**2)[::-1], axis=0)[::-1]
                tails = np.sqrt(squares[::STEP])
            ids, seats = candidates["vec_id"].to_numpy(), candidates["row"].to_numpy()
            order = pd.Series(np.arange(len(seats)), index=seats)
            for row, query_id, query in zip(queries["row"], queries["vec_id"], asked, strict=True):
                if whole:  # too large for exact doubles
                    near, score = np.arange(len(ids)), query.astype(object) @ stored.astype(object)
                else:
                    near, score = scores_in_block(query, stored, tails, min(k + 1, len(ids)))
                others = near != order.get(row, -1)
                score, found = score[others], ids[near[others]]
                if len(score) > k:
                    best = score >= np.partition(score, -k)[-k]
                    score, found = score[best], found[best]
                best = sorted(zip((-score).tolist(), found.tolist(), strict=True))[:k]
                rows += [(row, query_id, i, max(-(2**63), min(2**63 - 1, int(-s)))) for s, i in best]
        return pd.DataFrame(rows, columns=["row", "query_id", "vec_id", "score"]).astype("int64")

    return run


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best candidates of each query row of ``vectors(vec_id, embedding)``.

    Components become ``floor(scale * x)`` and scores are exact integers (held within 64
    bits).  Candidates are all other rows of the same length.  Ties go to the smaller
    ``vec_id``.  Rows with a null id or vector, an empty vector, or a null or non-finite
    component take no part.  ``is_query`` is a SQL condition on the columns.  Other columns
    do no harm.  Queries and candidates meet block by block, so no task holds more than
    one block of each.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = checkpoint(
        usable.select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.expr(is_query).alias("asks")
        )
    )
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks, candidate_blocks = -(-asking // QUERIES) or 1, -(-n // CANDIDATES) or 1
    size = F.size("vector").alias("size")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    asked = rows.where("asks").select("row", "vec_id", "vector", size, block(query_blocks).alias("q"), each(candidate_blocks).alias("c"))
    stored = rows.select("row", "vec_id", "vector", size, each(query_blocks).alias("q"), block(candidate_blocks).alias("c"))
    found = (
        asked.groupBy("size", "q", "c")
        .cogroup(stored.groupBy("size", "q", "c"))
        .applyInPandas(_search(k), "row long, query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return top_inner_products(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id % 20 = 0")
