"""Lifetime values, scores and campaign figures recomputed in plain Python from tables that have reference SQL."""

from __future__ import annotations

import math
from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pytest

from churnscope.functions.columns import P_ALIVE_BANDS
from churnscope.operators.features import COX_COVARIATES, FEATURE_COLUMNS
from churnscope.plans import inputs, jobs, model_jobs, service_jobs

DISCOUNT = 1.01


@pytest.fixture(scope="module")
def table(spark, data_root):
    """A function that gives a job's result as a pandas table, computed once."""
    base = f"{data_root}/sf0.001"

    @cache
    def result(name: str) -> pd.DataFrame:
        job = next(getattr(m, name) for m in (jobs, model_jobs, service_jobs) if hasattr(m, name))
        return job(spark, base).toPandas()

    result.params = inputs.params(spark, base)
    return result


def by_id(frame: pd.DataFrame) -> pd.DataFrame:
    assert frame["customer_id"].is_unique
    return frame.set_index("customer_id").sort_index()


def close(found, expected, tolerance=1e-9):
    np.testing.assert_allclose(np.asarray(found, float), np.asarray(expected, float), rtol=tolerance, atol=tolerance)


def expected_purchases(p, x, t_x, T, t):
    """E[Y(t)] of the BG/NBD model, its series summed term by term."""
    r, alpha, a, b = p["r"], p["alpha"], p["a"], p["b"]
    alive = 1.0 if x == 0 else 1 / (1 + a / (b + x - 1) * ((alpha + T) / (alpha + t_x)) ** (r + x))
    c, z = a + b + x - 1, t / (alpha + T + t)
    total = term = 1.0
    for k in range(3000):
        term *= (a + b - 1 - r + k) * (a - 1 + k) / ((c + k) * (k + 1)) * z
        total += term
    return alive * c / (a - 1) * (1 - (1 - z) ** (a - 1) * total)


def mean_spend(p, x, m):
    return m if x == 0 or p["p"] * x + p["q"] <= 1 else p["p"] * (p["v"] + x * m) / (p["p"] * x + p["q"] - 1)


def survival(table, covariates: pd.DataFrame, day: float) -> np.ndarray:
    """S(day) of the pinned Cox model, scaled on its matrix, with its interpolated baseline."""
    matrix, base = table("cox_matrix"), table("baseline_hazard").sort_values("duration")
    margin = np.zeros(len(covariates))
    for c in COX_COVARIATES:
        scale = matrix[c].std(ddof=0) or 1.0
        margin += table.params["cox"].get(c, 0.0) * (covariates[c].fillna(0).to_numpy(float) - matrix[c].mean()) / scale
    return np.exp(-np.interp(day, base["duration"], base["cumulative_hazard"]) * np.exp(margin))


def scoring_covariates(table) -> pd.DataFrame:
    """Snapshot values of active customers, whole-history values of other buyers."""
    active, history = by_id(table("feature_snapshot"))[COX_COVARIATES], by_id(table("cox_full_history_features"))[COX_COVARIATES]
    return pd.concat([active, history[~history.index.isin(active.index)]]).astype(float).sort_index()


def test_value_by_purchases_and_spend(table):
    found = by_id(table("clv_bgnbd"))
    for i, r in by_id(table("purchase_summary_rows")).iterrows():
        y = [0.0] + [expected_purchases(table.params["bgnbd"], r["frequency"], r["recency"], r["T"], 30 * k) for k in range(1, 25)]
        steps = [(y[k] - y[k - 1]) / DISCOUNT**k for k in range(1, 25)]
        spend = mean_spend(table.params["gamma_gamma"], r["frequency"], r["monetary_value"])
        close(found.loc[i, ["clv_6m", "clv_12m", "clv_24m"]], [spend * sum(steps[:k]) for k in (6, 12, 24)], 1e-7)


def test_summaries_of_values(table):
    clv = table("clv_bgnbd")
    for r in table("clv_horizon_summary").itertuples():
        v = clv[f"clv_{r.horizon_months}m"]
        close(r[2:], [len(v), v.mean(), v.std(), v.min(), *v.quantile([0.25, 0.5, 0.75]), v.max(), v.sum()])
    best = clv.sort_values(["clv_12m", "customer_id"], ascending=[False, True])["customer_id"].head(10)
    assert table("top_clv_customers").sort_values("rank")["customer_id"].tolist() == best.tolist()


def test_value_by_survival(table):
    found, train, rows = by_id(table("clv_survival")), by_id(table("purchase_summary")), by_id(table("purchase_summary_rows"))
    chances = by_id(table("survival_probabilities"))
    assert found.index.equals(chances.index)
    for i, r in found.iterrows():
        s = train.loc[i]
        repeats = s["frequency"] > 0 and s["monetary_value"] > 0
        spend = mean_spend(table.params["gamma_gamma"], s["frequency"], s["monetary_value"]) if repeats else rows.loc[i, "monetary_value"]
        rate = expected_purchases(table.params["bgnbd"], s["frequency"], s["recency"], s["T"], 60) / 2
        stay = chances.loc[i, ["s_30", "s_60", "s_90", "s_180"]].mean()
        close(r, [spend, rate, stay, max(0, spend * rate * stay * (1 - DISCOUNT ** (-365 / 30)) / 0.01)], 1e-7)


def test_comparisons_of_values(table):
    both = by_id(table("clv_bgnbd"))[["clv_12m"]].join(by_id(table("clv_survival"))[["clv_survival_12m"]], how="inner")
    both.columns = ["clv_bgnbd", "clv_survival"]
    both["difference"] = both["clv_survival"] - both["clv_bgnbd"]
    for r in table("clv_comparison").itertuples():
        v = both[r.measure]
        close(r[2:], [len(v), v.mean(), v.median(), v.std(), v.min(), v.max(), both["clv_bgnbd"].corr(both["clv_survival"])])
    band = pd.cut(by_id(table("p_alive"))["p_alive"].reindex(both.index), [-1, 0.3, 0.5, 0.7, 1], labels=P_ALIVE_BANDS)
    means = both.groupby(band, observed=True).agg({"difference": "size", "clv_bgnbd": "mean", "clv_survival": "mean"})
    found = table("clv_by_p_alive").set_index("band")
    assert set(found.index) == set(means.index)
    close(found, means.loc[found.index])


def test_scores_of_all_customers(table):
    found = by_id(table("batch_scoring_run"))
    rows, covariates = by_id(table("purchase_summary_rows")), scoring_covariates(table)
    churn, value, alive = by_id(table("churn_probability")), by_id(table("clv_bgnbd")), by_id(table("p_alive"))
    assert set(found.index) == set(table("load_shoppers")["customer_id"])
    assert (found["status"] == ["active" if i in churn.index else "lapsed" if i in rows.index else "no_purchases" for i in found.index]).all()
    buyers = found[found["status"] != "no_purchases"].index
    close(found.loc[buyers, "churn_probability"], churn["churn_probability"].reindex(buyers).fillna(1.0), 5.1e-5)
    close(found.loc[buyers, "p_alive"], alive.loc[buyers, "p_alive"], 5.1e-5)
    assert np.abs(found.loc[buyers, "clv_bgnbd"] - value.loc[buyers, "clv_12m"]).max() < 0.0051
    none = found[found["status"] == "no_purchases"].drop(columns="status")
    assert len(none) and (none == [1.0, 0.5, 0.0, 0.0, 0.0]).all(axis=None)

    days = table("baseline_hazard")["duration"].sort_values().tolist()
    curve = np.stack([survival(table, covariates.loc[buyers], d) for d in days], axis=1)
    median = [next((d for d, s in zip(days, c, strict=True) if s <= 0.5), math.nan) for c in curve]
    close(found.loc[buyers, "expected_remaining_lifetime"], median)
    stay = np.mean([survival(table, covariates.loc[buyers], d) for d in (30, 60, 90, 180)], axis=0)
    for i, s in zip(buyers, stay, strict=True):
        r = rows.loc[i]
        rate = 0.5 if r["T"] <= 0 else (r["frequency"] + 1) / (r["T"] / 30)
        expected = max(0, mean_spend(table.params["gamma_gamma"], r["frequency"], r["monetary_value"]) * rate * s * (1 - DISCOUNT**-12) / 0.01)
        assert found.loc[i, "clv_survival"] == pytest.approx(expected, abs=0.0051)
        assert by_id(table("clv_survival_empirical")).loc[i, "clv_survival"] == pytest.approx(expected)
    close(by_id(table("estimate_clv"))["clv"], found["clv_bgnbd"])


def test_survival_predictions(table):
    found, history = by_id(table("predict_survival")), by_id(table("cox_full_history_features"))
    buyers = found[found["status"] == "scored"].index
    assert set(buyers) == set(history.index) & set(found.index)
    curves = np.array([[p.prob for p in c] for c in found.loc[buyers, "survival_curve"]])
    close(curves, np.stack([survival(table, history.loc[buyers], d) for d in (30, 60, 90, 180, 365)], axis=1))
    other = found.drop(buyers)
    assert [tuple(p) for p in other["survival_curve"].iloc[0]] == [(30, 0.85), (60, 0.7), (90, 0.55)]
    assert (other["expected_remaining_lifetime"] == 180).all()


def test_survival_extremes_and_partial_effects(table):
    chances = table("survival_probabilities").sort_values(["s_60", "customer_id"])
    highest = chances.sort_values(["s_60", "customer_id"], ascending=[False, True])
    found = table("survival_extremes").set_index(["group_name", "rank"]).sort_index()
    assert found.loc["lowest"]["customer_id"].tolist() == chances["customer_id"].head(5).tolist()
    assert found.loc["highest"]["customer_id"].tolist() == highest["customer_id"].head(5).tolist()
    lowest = table("cox_matrix").set_index("customer_id").loc[[chances["customer_id"].iloc[0]]]
    curve = found.loc[("lowest", 1), "curve"]
    close([p.prob for p in curve], [survival(table, lowest, d)[0] for d in range(1, 366)])
    assert found["curve"].isna().sum() == 4

    middle = table("cox_matrix")[COX_COVARIATES].median().to_frame().T
    for r in table("partial_effects").itertuples():
        assert r.survival == pytest.approx(survival(table, middle.assign(RFM_score=r.RFM_score), r.day)[0])


def test_daily_chance_of_being_active(table):
    found = table("p_alive_timeline").sort_values(["customer_id", "day"])
    bought = table("load_purchases").groupby("customer_id")["transaction_date"].apply(sorted)
    end = max(d[-1] for d in bought) + pd.Timedelta(days=60)
    p = table.params["bgnbd"]
    assert set(found["customer_id"]) == set(bought.index)
    for i, rows in found.groupby("customer_id"):
        days = bought[i]
        assert len(rows) == (end - days[0]).days + 1
        for r in rows.iloc[:: max(1, len(rows) // 12)].itertuples():
            past = [d for d in days if d <= r.day]
            x, t_x, T = len(past) - 1, (past[-1] - days[0]).days, (r.day - days[0]).days
            odds = p["a"] / (p["b"] + x - 1) * ((p["alpha"] + T) / (p["alpha"] + t_x)) ** (p["r"] + x) if x and T else 0
            assert (r.x, r.t_x, r.T) == (x, t_x, T) and r.p_alive == pytest.approx(1 / (1 + odds))


def test_chance_of_being_active_against_later_churn(table):
    bought = table("load_purchases").groupby("customer_id")["transaction_date"].apply(lambda days: sorted(set(days)))
    p, found = table.params["bgnbd"], table("p_alive_validation").set_index("split")
    assert set(found.index) == {"train", "test"}
    later = table("customer_360")[["customer_id", "label"]].assign(snapshot_date=date(2025, 10, 31))
    for split, snapshots in (("train", table("training_snapshots")), ("test", later)):
        alive = []
        for r in snapshots.itertuples():
            past = [d for d in bought[r.customer_id] if d < r.snapshot_date]
            x, t_x, T = len(past) - 1, (past[-1] - past[0]).days, (r.snapshot_date - past[0]).days - 1
            odds = p["a"] / (p["b"] + x - 1) * ((p["alpha"] + T) / (p["alpha"] + t_x)) ** (p["r"] + x) if x else 0
            alive.append(1 / (1 + odds))
        alive, churned = np.array(alive), snapshots["label"].to_numpy() == 1
        lost = alive < 0.5
        counts = [(lost & churned).sum(), (~lost & ~churned).sum(), (lost & ~churned).sum(), (~lost & churned).sum()]
        assert found.loc[split, ["n", "tp", "tn", "fp", "fn"]].tolist() == [len(alive), *counts]
        assert found.loc[split, "accuracy"] == pytest.approx((counts[0] + counts[1]) / len(alive))
        apart = alive[~churned][:, None] - alive[churned][None]  # of each pair, the churned one should be lower
        area = ((apart > 1e-11).sum() + 0.5 * (abs(apart) <= 1e-11).sum()) / apart.size
        assert found.loc[split, "roc_auc"] == pytest.approx(area, abs=1e-6)


def test_campaign_run_names_the_best_strategy(table):
    found, roi = table("retention_campaign_run").set_index("strategy"), table("campaign_roi").set_index("strategy")
    assert set(found.index) == {"churn_score", "low_p_alive", "clv_x_risk"}
    shared = [c for c in roi.columns if c in found.columns]
    assert "roi_pct" in shared
    close(found[shared], roi.loc[found.index, shared])
    close(found["cost"], 50 * found["n_targets"])
    close(found["net_benefit"], found["value_saved"] - found["cost"])
    assert found.index[found["is_best"]].tolist() == [found["roi_pct"].idxmax()]


def test_exploration_report_holds_the_single_reports(table):
    found = table("exploration_report").set_index(["section", "item", "metric"])["value"]
    assert found.index.is_unique
    for section, key in (("churn_rate_by_window", "window_days"), ("lifetime_group_profile", "lifetime_group")):
        single = table(section).set_index(key)
        figures = found[section].unstack()
        assert set(figures.index) == set(single.index.astype(str))
        close(figures.loc[single.index.astype(str)], single[figures.columns])
    gaps = table("interval_summary").iloc[0]
    close(found["interval_summary"]["gap"], gaps[found["interval_summary"]["gap"].index])


def test_campaign_figures(table):
    customers, targets = by_id(table("customer_360")), table("budget_targets")
    close(customers["churn_probability"], 1 / (1 + np.exp(-_margin(table, customers.index))))
    joined = targets.join(customers, on="customer_id")
    for r in table("strategy_evaluation").itertuples():
        own = joined[joined["strategy"] == r.strategy]
        means = own[["churn_probability", "p_alive", "clv_bgnbd_12m", "RFM_score", "monetary", "frequency"]].mean()
        close(r[2:], [len(own), 100 * own["label"].mean(), 100 * own["is_high_value"].mean(), own["clv_bgnbd_12m"].sum(), *means])
    top = table("top_targets").set_index(["strategy", "rank"]).sort_index()
    expected = joined[joined["rank"] <= 10].set_index(["strategy", "rank"]).sort_index()
    assert top["customer_id"].equals(expected["customer_id"]) and top["segment"].equals(expected["segment"])


def _margin(table, ids) -> np.ndarray:
    logit = table.params["churn_logit"]
    matrix = by_id(table("cox_matrix")).loc[ids]  # the same snapshot
    return logit["intercept"] + sum(w * matrix[c].to_numpy() for c, w in logit.items() if c != "intercept")


def test_calibration_keeps_the_order(table):
    found, fit = table("calibration_report").set_index("metric"), table("platt_calibration").iloc[0]
    assert fit["a"] < 0 and fit["n_pos"] + fit["n_neg"] == len(table("model_matrix"))
    close(found.loc[["roc_auc", "average_precision"], "change"], [0, 0])
    brier = found.loc["brier"]
    assert brier["before"] == pytest.approx(table("brier_score")["brier"].iloc[0])
    assert brier["improvement_pct"] == pytest.approx(100 * (brier["before"] - brier["after"]) / brier["before"]) and brier["after"] < brier["before"]


def test_model_matrix_and_importance(table):
    matrix, snaps = table("model_matrix"), table("training_snapshots")
    keys = ["snapshot_date", "customer_id"]
    found = np.stack(matrix.sort_values(keys)["features"].to_list())
    expected = snaps.sort_values(keys)[FEATURE_COLUMNS].astype(float).replace([np.inf, -np.inf], np.nan).fillna(0)
    close(found, expected)
    coefficients = table("fit_logistic").set_index("term")["coefficient"].drop("intercept")
    importance = table("feature_importance").sort_values("rank")
    close(importance["abs_coefficient"], coefficients.abs().sort_values(ascending=False).head(20))
    close(importance["odds_ratio"], np.exp(coefficients[importance["feature"]]))


def test_hazard_ratios(table):
    found, fit = table("hazard_ratios"), table("fit_cox").set_index("covariate")
    close(found["coef"], fit.loc[found["covariate"], "coef"])
    close(found["hazard_ratio"], np.exp(found["coef"]))
    close(found["hr_upper_95"], np.exp(found["coef"] + 1.959964 * found["se"]))
    close(found["p"], [math.erfc(abs(z) / math.sqrt(2)) for z in found["coef"] / found["se"]], 1e-6)
    assert found.sort_values("rank")["hazard_ratio"].is_monotonic_decreasing


def test_answers_to_requests(table):
    found = table("score_request_batch").set_index("request_id")
    asked = table("request_validation").query("status == 200").set_index("request_id")
    customers = asked[asked["endpoint"] != "rank_customers_for_retention"]
    assert set(found.index) == set(customers.index)
    scores, lifetimes = by_id(table("batch_scoring_run")), by_id(table("predict_survival"))
    for i, r in found.iterrows():
        own = scores.loc[r["customer_id"]]
        if r["endpoint"] == "score_customer":
            columns = ["churn_probability", "p_alive", "expected_remaining_lifetime", "clv_bgnbd", "clv_survival"]
            close(r[columns], own[columns])
        elif r["endpoint"] == "predict_churn":
            expected = min(1, own["churn_probability"] * customers.loc[i, "horizon_days"] / 60) if own["status"] == "active" else 1
            assert r["churn_probability"] == pytest.approx(expected, abs=4e-4)
        elif r["endpoint"] == "predict_survival":
            close([r["expected_remaining_lifetime"]], [lifetimes.loc[r["customer_id"], "expected_remaining_lifetime"]])
        elif (customers.loc[i, "method"], customers.loc[i, "horizon_months"]) == ("bgnbd", 12):
            assert r["clv"] == own["clv_bgnbd"]
    ranked = table("rank_request_batch")
    rankings = asked.drop(customers.index)
    buyers = int((scores["status"] != "no_purchases").sum())
    assert ranked.groupby("request_id").size().to_dict() == {i: min(buyers, int(k)) for i, k in rankings["top_k"].items()}
    default = rankings.query("strategy == 'high_clv_high_churn' and top_k >= 100").index
    if len(default):
        first = ranked[(ranked["request_id"] == default[0]) & (ranked["rank"] <= 100)].sort_values("rank")
        assert first["customer_id"].tolist() == table("rank_for_retention").sort_values("rank")["customer_id"].tolist()
