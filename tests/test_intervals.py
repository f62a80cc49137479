"""Gaps between purchases, written out and counted."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from churnscope.operators import churn


def test_busy_days_are_written_in_parts_and_counted(spark, monkeypatch):
    monkeypatch.setattr(churn, "GAPS_TOGETHER", 4)
    days = [("A", 1, 1), ("A", 4, 9), ("A", 5, 12), ("B", 2, 5), ("C", 3, 1)]  # customer, day, purchases
    lines = [(c, dt.date(2025, 1, d)) for c, d, n in days for _ in range(n)]
    tx = spark.createDataFrame(lines, "customer_id string, transaction_date date")
    plain = pd.DataFrame(lines, columns=["c", "d"]).sort_values(["c", "d"])
    gaps = pd.to_datetime(plain["d"]).groupby(plain["c"]).diff().dt.days.dropna().astype(int)
    assert sorted(r.gap for r in churn.purchase_intervals(tx).collect()) == sorted(gaps)
    counts = churn.interval_counts(tx)
    assert {r["gap"]: r["rows"] for r in counts.collect()} == gaps.value_counts().to_dict()
    summary = churn.interval_summary(counts).first()
    assert (summary["count"], summary["mean"], summary["std"]) == (len(gaps), pytest.approx(gaps.mean()), pytest.approx(gaps.std()))
    assert summary["p95"] == pytest.approx(gaps.quantile(0.95))
    none = churn.interval_summary(churn.interval_counts(tx.where("customer_id = 'C'"))).first()
    assert none["count"] == 0 and none["mean"] is None and none["std"] is None
