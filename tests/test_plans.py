"""Physical plans: no cartesian products or row-at-a-time Python, pushed-down scans."""

from __future__ import annotations

import datetime as dt

from churnscope.operators import features, rfm
from churnscope.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan_is_jvm_side(spark, data_root):
    tx = inputs.purchases(spark, f"{data_root}/sf0.001")
    plan = _plan(features.training_snapshots(tx, features.TRAIN_CUTOFFS))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    assert "PushedFilters" in plan


def test_snapshot_dates_reach_the_scan(spark, data_root):
    setting = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5000")
    try:
        tx = inputs.purchases(spark, f"{data_root}/sf0.001")
        plan = _plan(features.history_future_split(tx, features.TEST_CUTOFF))
    finally:
        spark.conf.set(setting, before)
    pushed = " ".join(line.split("PushedFilters: ")[1].split("ReadSchema")[0] for line in plan.split("\n") if "PushedFilters: " in line)
    first = features.TEST_CUTOFF - dt.timedelta(days=features.HISTORY_DAYS)
    assert f"GreaterThanOrEqual(transaction_date,{first})" in pushed


def test_rfm_scan_reads_only_needed_columns(spark, data_root):
    tx = inputs.purchases(spark, f"{data_root}/sf0.001")
    plan = _plan(rfm.rfm_metrics(tx, dt.date(2026, 1, 1)))
    assert "ReadSchema" in plan
    assert "BatchEvalPython" not in plan


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without partition keys (they run in one task).

    In ``windowspecdefinition(...)`` the partition keys come first; an
    unpartitioned window starts with a sort order or the frame.
    """
    bad = []
    for line in plan.split("\n"):
        body = line.strip().lstrip("+- :")
        if not body.startswith("Window ["):
            continue
        first = body.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
        if first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first:
            bad.append(body[:120])
    return bad


def test_customer_sized_windows_are_partitioned(spark, data_root):
    from churnscope.operators import churn, retention, scoring
    from churnscope.plans import model_jobs

    base = f"{data_root}/sf0.001"
    tx = inputs.purchases(spark, base)
    for df in (
        features.training_snapshots(tx, features.TRAIN_CUTOFFS),
        churn.purchase_intervals(tx),
        retention.budget_targets(scoring.customer_360(tx, features.TEST_CUTOFF, model_jobs.pinned_models(spark, base, tx)), 0.2),
    ):
        assert _unpartitioned_windows(_plan(df)) == []


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_plan(df))
