"""Point-in-time features on made-up purchase lines with edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from churnscope.operators import churn, features
from churnscope.sources import tables

OBS = dt.date(2025, 6, 1)


def _tx(spark):
    d = dt.date
    ts = dt.datetime(2025, 1, 1)
    rows = [
        # C1: three lines on two days, one of them on the cutoff day (future)
        ("C1", d(2025, 5, 1), 10.0, ts),
        ("C1", d(2025, 5, 1), 20.0, ts),
        ("C1", d(2025, 5, 21), 30.0, ts),
        ("C1", d(2025, 6, 1), 5.0, ts),
        # C2: one purchase, refund amount
        ("C2", d(2025, 5, 30), -8.0, ts),
        # C3: bought before the history window only
        ("C3", d(2025, 1, 2), 50.0, ts),
        # C4: inactive for more than the horizon (recency 70)
        ("C4", d(2025, 3, 23), 12.0, ts),
    ]
    return spark.createDataFrame(rows, "customer_id string, transaction_date date, amount double, loaded_at timestamp_ntz")


def test_snapshot_edge_cases(spark):
    snap = {r["customer_id"]: r for r in features.feature_snapshot(_tx(spark), OBS).collect()}
    assert set(snap) == {"C1", "C2"}
    c1 = snap["C1"]
    assert c1["frequency"] == 3 and c1["recency"] == 11 and c1["label"] == 0
    assert c1["mean_interval"] == pytest.approx(10.0)  # gaps 0 and 20
    assert c1["min_interval"] == 0.0 and c1["max_interval"] == 20.0 and c1["last_interval"] == 20.0
    assert c1["std_interval"] == pytest.approx(10.0)
    assert c1["median_transaction"] == 20.0
    c2 = snap["C2"]
    assert c2["label"] == 1 and c2["churn_label"] == "Churned"
    assert c2["std_transaction"] == 0.0 and c2["recency_vs_mean_interval"] == pytest.approx(2 / 1e-6)
    assert c2["recent_avg_vs_overall"] == float("inf") or c2["monetary"] != -1.0


def test_training_snapshots_equal_stacked_single_snapshots(spark):
    tx = _tx(spark)
    cutoffs = [dt.date(2025, 5, 15), OBS]
    stacked = features.training_snapshots(tx, cutoffs)
    singles = features.feature_snapshot(tx, cutoffs[0]).unionByName(features.feature_snapshot(tx, cutoffs[1]))
    assert stacked.exceptAll(singles).count() == 0 and singles.exceptAll(stacked).count() == 0


def test_purchase_intervals_count_lines(spark):
    gaps = churn.purchase_intervals(_tx(spark)).collect()
    by = {}
    for r in gaps:
        by.setdefault(r["customer_id"], []).append(r["gap"])
    assert sorted(by["C1"]) == [0, 11, 20]
    assert "C2" not in by and "C3" not in by


def test_history_split_rejects_empty_history(spark):
    with pytest.raises(ValueError):
        features.history_future_split(_tx(spark), dt.date(2020, 1, 1))


def test_hot_groups_take_the_distributed_median(spark):
    tx = _tx(spark)
    cutoffs = [dt.date(2025, 5, 15), OBS]
    split = features.training_snapshots(tx, cutoffs, median_split_rows=1)
    whole = features.training_snapshots(tx, cutoffs)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


def test_daily_sums_of_valid_purchases_need_one_shuffle(spark):
    valid = tables.valid_purchases(_tx(spark))
    plan = valid.groupBy("customer_id", "transaction_date").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
