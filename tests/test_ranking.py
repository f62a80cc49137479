"""Distributed ranks, running totals and exact quantiles against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnscope.functions.columns import quintile_bucket
from churnscope.operators.ranking import exact_quantiles, global_ranks, running_totals
from churnscope.operators.rfm import rank_quintiles


def _frame(spark, n=500, seed=7):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["a", "b", "c"], n),
            "v": rng.integers(0, 20, n).astype(float),  # many ties
            "id": [f"C{i:05d}" for i in rng.permutation(n)],
            "w": rng.integers(1, 5, n),
        }
    )
    return pdf, spark.createDataFrame(pdf).repartition(7)


def test_running_totals_match_pandas(spark):
    pdf, df = _frame(spark)
    out = running_totals(df, ["g"], ["v", "id"], ["w"], num_partitions=5).toPandas()
    exp = pdf.sort_values(["g", "v", "id"]).copy()
    exp["pos"] = exp.groupby("g").cumcount() + 1
    exp["cum"] = exp.groupby("g")["w"].cumsum()
    merged = out.merge(exp, on=["g", "id"])
    assert len(merged) == len(pdf)
    assert (merged["_pos"] == merged["pos"]).all()
    assert (merged["_cum_w"] == merged["cum"]).all()
    assert (merged["_n"] == merged.groupby("g")["id"].transform("count")).all()


def test_running_totals_descending_without_groups(spark):
    pdf, df = _frame(spark)
    out = running_totals(df, [], [F.col("v").desc(), F.col("id")], num_partitions=3).toPandas()
    exp = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    exp["pos"] = np.arange(1, len(exp) + 1)
    merged = out.merge(exp, on="id")
    assert (merged["_pos"] == merged["pos"]).all()


@pytest.mark.parametrize("discrete", [False, True])
def test_exact_quantiles_interpolate_like_numpy(spark, discrete):
    pdf, df = _frame(spark)
    probs = [0.0, 0.2, 0.25, 0.5, 0.9, 0.99, 1.0]
    out = exact_quantiles(df, ["g"], "v", probs, discrete=discrete).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        want = np.quantile(part["v"].to_numpy(), probs, method="linear")
        got = out.loc[g, [f"q{i}" for i in range(len(probs))]].to_numpy(dtype=float)
        np.testing.assert_allclose(got, want, rtol=1e-12)


def test_quantile_example_and_nulls(spark):
    # p90 of 1, 2, 4, 10 is 8.2; the null is ignored.
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 10.0), (1, None)], "k int, v double")
    q = exact_quantiles(df, ["k"], "v", [0.9]).collect()[0]["q0"]
    assert q == pytest.approx(8.2)


def test_rank_quintiles_example(spark):
    # Ranks 1..7 give buckets 1, 1, 2, 3, 4, 5, 5.
    df = spark.createDataFrame([(i, f"C{i}") for i in range(1, 8)], "v int, id string")
    ranked = global_ranks(df, [], ["v", "id"]).withColumn("b", quintile_bucket("_pos", "_n"))
    got = [r["b"] for r in ranked.orderBy("v").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]
    one = global_ranks(df.limit(1), [], ["v", "id"]).withColumn("b", quintile_bucket("_pos", "_n"))
    assert one.collect()[0]["b"] == 1


def test_quintiles_from_their_ends_equal_the_ranks(spark):
    """Ties, nulls and groups of one row fall into the quintile of their exact rank."""
    _, df = _frame(spark)
    df = df.withColumn("u", F.when(F.col("w") > 1, F.rand(3))).unionByName(
        spark.createDataFrame([("one", 1.0, "C", 1, 0.5)], "g string, v double, id string, w bigint, u double")
    )
    df = df.localCheckpoint()
    found = {(r.g, r.id): (r.a, r.b) for r in rank_quintiles(df, ["g"], {"a": "v", "b": "u"}, "id").collect()}
    ranks = [global_ranks(df, ["g"], [c, "id"]).select("g", "id", quintile_bucket("_pos", "_n").alias(c)) for c in ("v", "u")]
    assert found == {(r.g, r.id): (r.v, r.u) for r in ranks[0].join(ranks[1], ["g", "id"]).collect()}
