"""Model fits reach the optimum of their stated objectives.

Each objective is re-implemented here with NumPy over the same made-up rows;
the fitted parameters must make its numerical gradient vanish.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnscope.operators import bgnbd, survival
from churnscope.operators.logistic import fit_weighted_logistic


def _num_grad(f, x, h=1e-6):
    g = np.zeros_like(x)
    for i in range(len(x)):
        e = np.zeros_like(x)
        e[i] = h
        g[i] = (f(x + e) - f(x - e)) / (2 * h)
    return g


def _summary(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    T = rng.integers(30, 365, n).astype(float)
    x = rng.poisson(3, n).astype(float)
    tx = np.where(x > 0, np.floor(T * rng.uniform(0.2, 1.0, n)), 0.0)
    m = np.where(x > 0, rng.gamma(4.0, 10.0, n), 0.0)
    pdf = pd.DataFrame({"customer_id": [f"C{i}" for i in range(n)], "frequency": x, "recency": tx, "T": T, "monetary_value": m})
    return pdf, spark.createDataFrame(pdf)


def _bg_objective(pdf, params, pen=0.01):
    scale = pdf["T"].max()
    r, al, a, b = params
    al = al / scale
    x, tx, T = pdf["frequency"].to_numpy(), pdf["recency"].to_numpy() / scale, pdf["T"].to_numpy() / scale
    ll = 0.0
    for xi, ti, Ti in zip(x, tx, T):
        A = math.lgamma(r + xi) - math.lgamma(r) + r * math.log(al) + math.lgamma(a + b) + math.lgamma(b + xi) - math.lgamma(b) - math.lgamma(a + b + xi)
        term = (al + Ti) ** (-(r + xi))
        if xi > 0:
            term += a / (b + xi - 1) * (al + ti) ** (-(r + xi))
        ll += A + math.log(term)
    return -ll / len(x) + pen * (r * r + al * al + a * a + b * b)


def test_bgnbd_fit_is_a_stationary_point(spark):
    pdf, df = _summary(spark)
    fit = bgnbd.fit_bgnbd(df)
    assert fit["converged"]
    theta = np.log([fit["r"], fit["alpha"], fit["a"], fit["b"]])

    def f(t):
        return _bg_objective(pdf, np.exp(t))

    assert f(theta) == pytest.approx(fit["objective"], rel=1e-8)
    assert np.max(np.abs(_num_grad(f, theta))) < 1e-5


def _gg_objective(pdf, params, pen=0.01):
    p, q, v = params
    rep = pdf[(pdf["frequency"] > 0) & (pdf["monetary_value"] > 0)]
    ll = 0.0
    for x, m in zip(rep["frequency"], rep["monetary_value"]):
        ll += (math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v) + (p * x - 1) * math.log(m)
               + p * x * math.log(x) - (p * x + q) * math.log(x * m + v))
    return -ll / len(rep) + pen * (p * p + q * q + v * v)


def _cox_frame(spark, n=300, seed=11):
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n, 3))
    dur = np.maximum(1, np.round(rng.exponential(30 * np.exp(-0.5 * z[:, 0]), n)))  # rounded: many tied durations
    ev = (rng.uniform(size=n) < 0.7).astype(float)
    pdf = pd.DataFrame({"customer_id": [f"C{i}" for i in range(n)], "duration": dur, "event": ev, "a": z[:, 0], "b": z[:, 1], "c": z[:, 2]})
    return pdf, spark.createDataFrame(pdf)


def _efron_loglik(pdf, beta, cols, pen=0.01):
    z = pdf[cols].to_numpy()
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    d, e = pdf["duration"].to_numpy(), pdf["event"].to_numpy()
    lp = z @ beta
    w = np.exp(lp)
    ll = 0.0
    for t in np.unique(d[e == 1]):
        dmask = (d == t) & (e == 1)
        rmask = d >= t
        k = dmask.sum()
        ll += lp[dmask].sum()
        for l in range(k):
            ll -= math.log(w[rmask].sum() - l / k * w[dmask].sum())
    return ll - len(d) * pen / 2 * float(beta @ beta)


def test_cox_fit_maximises_efron_likelihood(spark):
    pdf, df = _cox_frame(spark)
    cols = ["a", "b", "c"]
    model = survival.fit_cox(df, cols)

    def f(b):
        return -_efron_loglik(pdf, b, cols)

    assert np.max(np.abs(_num_grad(f, model.coef))) < 1e-4
    assert model.coef[0] > 0  # a raises the hazard in the made-up data
    assert np.all(np.diff(model.baseline_cumhaz) >= 0)


@pytest.mark.parametrize("block_points", [7, 40, 1000])
def test_concordance_matches_pair_count(spark, block_points):
    pdf, df = _cox_frame(spark, n=250)
    pdf.loc[100:180, ["a", "b", "c"]] = pdf.loc[3, ["a", "b", "c"]].to_numpy()  # equal risks
    df = spark.createDataFrame(pdf)
    cols = ["a", "b", "c"]
    model = survival.pinned_model(df, {"a": 0.7, "b": 0.0, "c": 0.0}, cols)
    got = survival.concordance_index(df, model, block_points).collect()[0]
    z = pdf[cols].to_numpy()
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    w = np.exp(0.7 * z[:, 0])
    d, e = pdf["duration"].to_numpy(), pdf["event"].to_numpy()
    comp = conc = tied = 0
    for i in range(len(d)):
        if e[i] != 1:
            continue
        for j in range(len(d)):
            if d[j] > d[i] or (d[j] == d[i] and e[j] == 0):
                comp += 1
                conc += w[i] > w[j]
                tied += w[i] == w[j]
    assert (got["comparable"], got["concordant"], got["tied"]) == (comp, conc, tied)
    assert got["c_index"] == pytest.approx((conc + 0.5 * tied) / comp)


def test_concordance_without_pairs(spark):
    _, df = _cox_frame(spark, n=30)
    model = survival.pinned_model(df, {"a": 0.7}, ["a", "b", "c"])
    assert tuple(survival.concordance_index(df.where("event = 0"), model).first()) == (0, 0, 0, None)
    assert tuple(survival.concordance_index(df.limit(0), model).first()) == (0, 0, 0, None)


def test_tie_sums_equal_adding_every_term():
    rng = np.random.default_rng(2)
    for _ in range(400):
        d = int(10 ** rng.uniform(0, 5))
        events = 10 ** rng.uniform(-3, 3) * d
        at_risk = events * (1 + rng.choice([0, 1]) * 10 ** rng.uniform(-9, 7))
        share = np.arange(d) / d
        phi = at_risk - share * events
        expected = [np.log(phi).sum(), (1 / phi).sum(), (share / phi).sum(), (1 / phi**2).sum(), (share / phi**2).sum(), (share**2 / phi**2).sum()]
        found = survival.tie_sums(at_risk, events, d)
        # The weighted sums enter the fit times the events' weight, beside terms as large as d.
        scale = np.array([1, at_risk, events, at_risk**2, at_risk * events, events**2]) / d
        assert np.abs((np.array(found) - expected) * scale).max() < 1e-9 * max(1, *np.abs(np.array(expected) * scale))


def test_weighted_logistic_reaches_optimum(spark):
    rng = np.random.default_rng(5)
    n = 600
    X = rng.normal(size=(n, 3))
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-(X @ [1.0, -2.0, 0.5] + 0.3)))).astype(float)
    w = np.where(y == 1, 1.5, 0.75)
    pdf = pd.DataFrame({"x0": X[:, 0], "x1": X[:, 1], "x2": X[:, 2], "y": y, "w": w})
    df = spark.createDataFrame(pdf)
    fit = fit_weighted_logistic(df, [F.col("x0"), F.col("x1"), F.col("x2")], F.col("y"), F.col("w"), l2=1.0)

    def obj(b):
        m = b[0] + X @ b[1:]
        return float(np.sum(w * (np.logaddexp(0, m) - y * m)) + 0.5 * np.sum(b[1:] ** 2))

    beta = np.concatenate([[fit.intercept], fit.coef])
    assert fit.converged
    assert np.max(np.abs(_num_grad(obj, beta))) < 1e-5
