"""Expensive steps run once: what follows reads their stored or shuffled rows."""

from __future__ import annotations

import datetime as dt

from churnscope.functions.bgnbd import BgNbdParams
from churnscope.operators import bgnbd
from churnscope.plans import model_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_both_lifetime_values_are_computed_once(spark, monkeypatch):
    bg = spark.createDataFrame([("A", 5.0, 0.5), ("B", 7.0, 0.9)], "customer_id string, clv_12m double, p_alive double")
    sv = spark.createDataFrame([("A", 4.0)], "customer_id string, clv_survival_12m double")
    monkeypatch.setattr(model_jobs, "_clv_bgnbd", lambda *_: bg)
    monkeypatch.setattr(model_jobs, "_clv_survival", lambda *_: sv)
    both = model_jobs._clv_both(spark, "")
    assert "Join" not in _plan(both)
    assert [tuple(r) for r in both.collect()] == [("A", 5.0, 0.5, 4.0)]


def test_timeline_shuffles_purchase_days_alone(spark):
    tx = spark.createDataFrame(
        [("A", dt.date(2025, 1, 1)), ("A", dt.date(2025, 1, 3)), ("A", dt.date(2025, 1, 3)), ("B", dt.date(2025, 1, 4))],
        "customer_id string, transaction_date date",
    )
    found = bgnbd.p_alive_timeline(tx, BgNbdParams(1.0, 1.0, 1.0, 1.0), future_days=1)
    assert _plan(found).count("Join") == 1  # the last date alone
    rows = [(r.customer_id, r.day.day, r.x, r.t_x, r.T) for r in found.orderBy("customer_id", "day").collect()]
    assert rows == [("A", 1, 0, 0, 0), ("A", 2, 0, 0, 1), ("A", 3, 2, 2, 2), ("A", 4, 2, 2, 3), ("A", 5, 2, 2, 4), ("B", 4, 0, 0, 0), ("B", 5, 0, 0, 1)]
