"""Approximate statistics stay within their stated error of the exact ones."""

from __future__ import annotations

import numpy as np

from churnscope.plans import jobs


def test_approx_percentiles_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = {(r["column_name"], r["p"]): r["value"] for r in jobs.approx_percentiles(spark, base).collect()}
    columns = {
        "amount": np.sort(np.array([r["amount"] for r in jobs.load_purchases(spark, base).select("amount").collect()])),
        "gap": np.sort(np.array([r["gap"] for r in jobs.purchase_intervals(spark, base).select("gap").collect()], dtype=float)),
    }
    for (name, p), value in approx.items():
        xs = columns[name]
        n = len(xs)
        lo = np.searchsorted(xs, value, side="left")
        hi = np.searchsorted(xs, value, side="right")
        assert hi > lo, "the estimate is a value of the column"
        # Some rank of the value lies within 0.001 n of p n.
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_approx_monthly_buyers_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = {r["month"]: r for r in jobs.monthly_activity(spark, base).collect()}
    for r in jobs.approx_monthly_buyers(spark, base).collect():
        e = exact[r["month"]]
        assert r["purchases"] == e["purchases"]
        assert abs(r["approx_buyers"] - e["buyers"]) <= 0.05 * e["buyers"]
        if e["buyers"] <= 100:
            assert r["approx_buyers"] == e["buyers"]
