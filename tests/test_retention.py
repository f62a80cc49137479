"""Retention targeting against values worked out by hand on small made-up tables."""

from __future__ import annotations

import hashlib

import pytest

from churnscope.operators import bgnbd, profiling, retention

SCORES = [  # customer_id, churn_probability, clv_bgnbd, p_alive
    ("A", 0.9, 0.0, 0.5),
    ("B", 0.5, 100.0, 0.1),
    ("C", 0.5, 100.0, 0.9),
    ("D", 0.2, 50.0, 0.3),
]


def _scores(spark):
    return spark.createDataFrame(SCORES, "customer_id string, churn_probability double, clv_bgnbd double, p_alive double")


@pytest.mark.parametrize(
    ("strategy", "order"),
    [("high_clv_high_churn", "BCDA"), ("high_churn", "ABCD"), ("low_p_alive", "BDAC")],
)
def test_ranking_by_strategy(spark, strategy, order):
    rows = retention.rank_for_retention(_scores(spark), 3, strategy).orderBy("rank").collect()
    assert [(r["rank"], r["customer_id"]) for r in rows] == list(enumerate(order[:3], 1))


def test_ranking_rejects_unknown_parameters(spark):
    for arguments in ((0,), (10_001,), (5, "HIGH_CHURN")):
        with pytest.raises(ValueError):
            retention.rank_for_retention(_scores(spark), *arguments)


def _customers(spark):
    rows = [(f"C{i:02}", i / 10, 1 - i / 10, float(100 - i), 0.5, i % 2) for i in range(10)]
    return spark.createDataFrame(
        rows, "customer_id string, churn_probability double, p_alive double, clv_bgnbd_12m double, churn_risk_60d double, label int"
    )


def test_budget_targets_and_their_overlap(spark):
    customers = _customers(spark)
    targets = retention.budget_targets(customers, 0.2).cache()
    found = {(r["strategy"], r["rank"]): r for r in targets.collect()}
    picked = {key: r["customer_id"] for key, r in found.items()}
    assert picked == {
        ("churn_score", 1): "C09",
        ("churn_score", 2): "C08",
        ("low_p_alive", 1): "C09",
        ("low_p_alive", 2): "C08",
        ("clv_x_risk", 1): "C00",
        ("clv_x_risk", 2): "C01",
    }
    assert found["churn_score", 1]["cutoff"] == pytest.approx(0.72)  # between 0.7 and 0.8
    assert found["low_p_alive", 1]["cutoff"] == pytest.approx(0.28)
    assert found["clv_x_risk", 1]["cutoff"] is None
    overlap = {r["combination"]: (r["count"], r["pct_of_budget"]) for r in retention.strategy_overlap(targets, customers, 0.2).collect()}
    assert overlap == {
        "churn_score&low_p_alive": (2, 100.0),
        "churn_score&clv_x_risk": (0, 0.0),
        "low_p_alive&clv_x_risk": (0, 0.0),
        "all_three": (0, 0.0),
    }


def test_campaign_economics_and_best_strategy(spark):
    rows = [("low_p_alive", 314, 100 * 131 / 314, 585186 / 314), ("churn_score", 314, 100 * 131 / 314, 585186 / 314), ("clv_x_risk", 0, None, None)]
    evaluation = spark.createDataFrame(rows, "strategy string, n_targets long, actual_churn_pct double, mean_clv double")
    roi = retention.campaign_roi(evaluation)
    r = roi.where("strategy = 'churn_score'").first()
    assert (r["cost"], r["customers_retained"]) == (15700.0, pytest.approx(39.3))
    assert r["value_saved"] == pytest.approx(73241, abs=1)
    assert r["roi_pct"] == pytest.approx(366.5, abs=0.05)
    assert roi.where("strategy = 'clv_x_risk'").first()["roi_pct"] == 0
    assert retention.best_strategy(roi).first()["strategy"] == "churn_score"  # a tie goes to the earlier strategy


def test_columns_are_capped_at_the_lower_quantile(spark):
    df = spark.createDataFrame([(str(i), float(i), float(10 * i)) for i in range(21)] + [("none", None, 5.0)], "id string, a double, b double")
    rows = {r["id"]: r for r in profiling.cap_at_quantile(df, "id", "a", "b").collect()}
    assert len(rows) == 22
    assert {r["cap"] for r in rows.values()} == {19.0}
    assert (rows["20"]["a_capped"], rows["20"]["b_capped"], rows["1"]["b_capped"]) == (19.0, 19.0, 10.0)
    assert rows["none"]["a_capped"] is None


def test_representative_customers(spark):
    picks = lambda rows: {r["role"]: r["customer_id"] for r in bgnbd.representative_customers(spark.createDataFrame(rows, "customer_id string, frequency double")).collect()}
    assert picks([("A", 20.0), ("B", 3.0), ("C", 90.0), ("D", 0.0)]) == {"frequent": "A", "occasional": "B"}
    assert picks([("A", 9.0), ("B", 9.0), ("C", 7.0), ("D", 0.0)]) == {"frequent": "A", "occasional": "C"}


def test_held_out_targets_follow_from_the_hash(spark):
    ids = [f"C{i:03}" for i in range(300)]
    expected = {i: "held_out" if int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 < 20 else "treated" for i in ids}
    targets = spark.createDataFrame([(s, i) for s in ("churn_score", "clv_x_risk") for i in ids], "strategy string, customer_id string")
    grouped = retention.campaign_groups(targets)
    assert all(r["group"] == expected[r["customer_id"]] for r in grouped.collect())
    labels = spark.createDataFrame([(i, int(expected[i] == "held_out" or n % 2)) for n, i in enumerate(ids)], "customer_id string, label int")
    rows = {(r["strategy"], r["group"]): r for r in retention.campaign_uplift(grouped, labels).collect()}
    assert len(rows) == 6
    for strategy in ("churn_score", "clv_x_risk"):
        treated, held_out = rows[strategy, "treated"], rows[strategy, "held_out"]
        assert treated["customers"] + held_out["customers"] == 300 and held_out["churn_pct"] == 100
        assert treated["uplift_points"] == held_out["uplift_points"] == pytest.approx(100 - treated["churn_pct"])
    assert tuple(rows["low_p_alive", "treated"])[2:] == (0, 0, None, None)
