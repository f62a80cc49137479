"""Drift, late data, cohorts and forecasts against values worked out by hand or with NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from churnscope.functions.bgnbd import BgNbdParams, GammaGammaParams
from churnscope.operators import bgnbd, cohorts, monitoring

BG, GG = BgNbdParams(0.243, 4.414, 0.793, 2.426), GammaGammaParams(6.25, 3.74, 15.44)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def purchases(spark, rows):
    """``rows``: customer, day, amount and optionally the day of loading (the purchase day otherwise)."""
    full = [(c, day(d), a, dt.datetime.fromisoformat(f"{(late or [d])[0]}T23:00:00")) for c, d, a, *late in rows]
    return spark.createDataFrame(full, "customer_id string, transaction_date date, amount double, loaded_at timestamp_ntz")


def plain_ks(a, b):
    values = np.concatenate([a, b])
    return max(abs(np.searchsorted(np.sort(a), values, "right") / len(a) - np.searchsorted(np.sort(b), values, "right") / len(b)))


def test_feature_drift_equals_numpy(spark):
    rng = np.random.default_rng(3)
    columns = {"wide": (rng.normal(size=900), rng.normal(0.3, 2, 500)), "ties": (rng.integers(0, 4, 900), rng.integers(1, 5, 500))}
    columns |= {"constant": (np.zeros(900), np.zeros(500)), "apart": (np.zeros(900), np.ones(500)), "noise": (np.full(900, 0.3), np.full(500, 0.1 + 0.2))}
    sides = [spark.createDataFrame([tuple(map(float, r)) for r in zip(*(v[i] for v in columns.values()))], list(columns)) for i in (0, 1)]
    found = {r.feature: r for r in monitoring.feature_drift(*sides, list(columns)).collect()}
    for name, (a, b) in columns.items():
        expected = 0 if name == "noise" else plain_ks(a, b)
        assert found[name].ks == pytest.approx(expected, abs=1e-12), name
        assert (found[name].train_mean, found[name].current_mean) == (pytest.approx(a.mean()), pytest.approx(b.mean()))
    repeated = monitoring.feature_drift(sides[0].union(sides[0]), sides[1], list(columns)).collect()
    assert {r.feature: pytest.approx(r.ks) for r in repeated} == {name: r.ks for name, r in found.items()}
    empty = monitoring.feature_drift(sides[0], sides[1].limit(0), ["ties"]).first()
    assert empty.train_mean is not None and empty.current_mean is None and empty.ks is None


def test_drift_lists_only_values_near_the_largest_gap(spark, monkeypatch):
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=4000), rng.normal(1.0, 1.1, 3000)
    listed = []
    totals = monitoring.running_totals
    monkeypatch.setattr(monitoring, "running_totals", lambda df, *rest: listed.append(df.count()) or totals(df, *rest))
    # Few bins, so that the largest gap lies inside one.
    monkeypatch.setattr(monitoring, "BINS", 20)
    sides = [spark.createDataFrame([(float(v), 1.0) for v in x], "x double, same double").repartition(3) for x in (a, b)]
    found = {r.feature: r.ks for r in monitoring.feature_drift(*sides, ["x", "same"]).collect()}
    assert found == {"x": pytest.approx(plain_ks(a, b), abs=1e-12), "same": 0.0}
    assert 0 < sum(listed) < 7000 / 2


def test_late_purchases_only_add(spark):
    tx = purchases(spark, [
        ("A", "2025-03-01", 10.0), ("A", "2025-03-20", 10.0, "2025-04-05"),  # known with an older purchase
        ("B", "2025-03-10", 7.5, "2025-04-01"),  # unknown at the end of March
        ("C", "2025-03-15", 1.0, "2025-03-31"), ("D", "2025-01-02", 3.0, "2025-06-01"),  # the last one isn't active any more
    ])
    march, april = monitoring.late_arrival_restatement(tx, {"intercept": 0.0, "recency": 0.1}, [day("2025-04-30"), day("2025-03-31")]).orderBy("snapshot_date").collect()
    assert tuple(march)[1:7] == (3, 20.5, 2, 3, 1, 1)
    chance = lambda *recencies: pytest.approx(np.mean([1 / (1 + np.exp(-0.1 * r)) for r in recencies]))
    assert (march.mean_churn_known, march.mean_churn_final) == (chance(30, 16), chance(11, 16))
    assert tuple(april)[1:7] == (0, 0.0, 3, 3, 0, 0)
    with pytest.raises(ValueError, match="monetary"):
        monitoring.late_arrival_restatement(tx, {"monetary": 1.0}, [day("2025-03-31")])


def test_forecasts_against_later_purchases(spark):
    rows = [("A", "2025-01-01", 10.0), ("A", "2025-02-01", 20.0), ("B", "2025-02-20", 5.0), ("A", "2025-03-01", 4.0), ("A", "2025-04-29", -1.0)]
    tx = purchases(spark, rows + [("A", "2025-04-30", 99.0), ("NEW", "2025-03-05", 50.0)])
    found = {r.band: r for r in monitoring.value_forecast_backtest(tx, day("2025-03-01"), BG, GG).collect()}
    assert set(found) == {"Critical", "High", "Medium", "Low", "ALL"}
    total = found.pop("ALL")
    for column in ("customers", "forecast_purchases", "actual_purchases", "forecast_spend", "actual_spend"):
        assert sum(r[column] for r in found.values()) == pytest.approx(total[column])
    assert (total.customers, total.actual_purchases, total.actual_spend) == (2, 2, 3.0)
    expected = bgnbd.expected_purchases(bgnbd.purchase_summary_rows(tx, day("2025-03-01")), BG)
    assert total.forecast_purchases == pytest.approx(sum(r.expected_60d for r in expected.collect()))
    assert total.spend_error_pct == pytest.approx(100 * (total.forecast_spend - 3) / 3)
    assert any(r.customers == 0 and r.spend_error_pct is None for r in found.values())


def test_cohorts_have_every_month(spark):
    master = spark.createDataFrame(
        [("A", day("2025-01-31")), ("B", day("2025-01-01")), ("C", day("2025-03-05")), ("D", None), ("E", day("2025-06-01"))], "customer_id string, signup_date date"
    )
    tx = purchases(spark, [("A", "2025-01-31", 1.0), ("A", "2025-01-31", 2.0), ("A", "2025-03-01", -2.0), ("B", "2025-03-31", 0.0), ("D", "2025-02-01", 1.0), ("a", "2025-02-01", 1.0)])
    found = cohorts.cohort_retention(master, tx).orderBy("cohort", "month").collect()
    assert [tuple(r) for r in found] == [
        ("2025-01", "2025-01", 0, 2, 1, 0.5), ("2025-01", "2025-02", 1, 2, 0, 0.0), ("2025-01", "2025-03", 2, 2, 2, 1.0), ("2025-03", "2025-03", 0, 1, 0, 0.0),
    ]


def test_moves_between_segments(spark):
    days = [day("2025-01-31"), day("2025-02-28"), day("2025-03-31")]
    rows = [("A", 0, "Loyal"), ("A", 1, "Loyal"), ("A", 2, "At Risk"), ("B", 0, "Loyal"), ("B", 2, "Loyal"), ("C", 1, "Promising")]
    snaps = spark.createDataFrame([(c, days[i], s) for c, i, s in rows], "customer_id string, snapshot_date date, segment string")
    found = {(days.index(r.from_cutoff), r.from_segment, r.to_segment): (r.customers, r.share) for r in cohorts.segment_migration(snaps, days).collect()}
    assert found == {
        (0, "Loyal", "Loyal"): (1, 0.5), (0, "Loyal", "Inactive"): (1, 0.5),
        (1, "Loyal", "At Risk"): (1, 1.0), (1, "Promising", "Inactive"): (1, 1.0),
    }
