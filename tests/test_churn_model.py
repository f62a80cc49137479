"""Churn models keep their scores when saved, and are validated on what was known in time."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest

from churnscope.operators import churn_model
from churnscope.operators.features import FEATURE_COLUMNS

DAYS = [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 4, 15), dt.date(2025, 5, 15)]


@pytest.fixture(scope="module")
def matrix(spark):
    """Made-up rows at four cutoffs; the label follows the first feature, with noise."""
    rng = np.random.default_rng(9)
    rows = []
    for i in range(800):
        x = rng.normal(size=len(FEATURE_COLUMNS)) * 3
        rows.append((f"C{i}", DAYS[i % 4], *map(float, x), int(x[0] + rng.normal() > 0)))
    schema = "customer_id string, snapshot_date date, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", label int"
    return spark.createDataFrame(rows, schema).repartition(2).cache()


def test_saved_models_give_the_same_scores(spark, matrix):
    models = churn_model.fit_models(matrix)
    report, best = churn_model.compare(models, matrix)
    rows = {r.model: r for r in report.collect()}
    assert set(rows) == {"logistic_regression", "random_forest", "gradient_boosting"}
    assert [n for n, r in rows.items() if r.is_best] == [best.name] == [max(rows, key=lambda n: rows[n].average_precision)]
    for model in models:
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
        model = model.calibrated(matrix)
        model.save(spark, path)
        loaded = churn_model.ChurnModel.load(spark, path)
        columns = ["customer_id", "raw_probability", "churn_probability"]
        scores = [sorted(map(tuple, m.probabilities(matrix).select(columns).collect())) for m in (model, loaded)]
        assert scores[0] == scores[1] and loaded.name == model.name
        ranked = sorted((raw, p) for _, raw, p in scores[0])
        assert all(a[1] <= b[1] for a, b in zip(ranked, ranked[1:], strict=False)) and 0 < ranked[0][1] < ranked[-1][1] < 1


def test_extreme_margins_stay_in_order(spark, matrix):
    [model] = churn_model.fit_models(matrix, [churn_model.LOGISTIC])
    model.fit.coef = model.fit.coef * 1000
    model.calibration = (-3.0, 0.1)
    ranked = sorted((r.raw_probability, r.churn_probability) for r in model.probabilities(matrix).collect())
    assert all(a[1] <= b[1] for a, b in zip(ranked, ranked[1:], strict=False)) and 0 < ranked[0][1] < ranked[-1][1] < 1


def test_validation_uses_only_labels_known_in_time(spark, matrix):
    found = {r.test_cutoff: r for r in churn_model.walk_forward(matrix).collect()}
    # 60 days after January 31 are over by April 1, those after February 28 by April 29.
    assert {t: (r.train_cutoffs, r.train_rows, r.test_rows) for t, r in found.items()} == {DAYS[2]: (1, 200, 200), DAYS[3]: (2, 400, 200)}
    assert all(0.8 < r.roc_auc <= 1 and 0 < r.brier < 0.25 for r in found.values())
    earlier = churn_model.walk_forward(matrix.where("snapshot_date < '2025-05-01'")).first()
    assert [earlier[c] for c in earlier.asDict() if c != "test_cutoff"] == pytest.approx(list(found[DAYS[2]])[1:])
    one_label = matrix.where("label = 1 OR snapshot_date > '2025-03-01'")
    assert churn_model.walk_forward(one_label).orderBy("test_cutoff").first().roc_auc is None


def test_reasons_add_up_to_the_score(spark, matrix):
    [model] = churn_model.fit_models(matrix, [churn_model.LOGISTIC])
    everything = {}
    for r in churn_model.churn_reasons(model, matrix, k=len(FEATURE_COLUMNS)).collect():
        everything.setdefault(r.customer_id, []).append(r)
    rows = {r.customer_id: r for r in matrix.collect()}
    top = {(r.customer_id, r["rank"]): r for r in churn_model.churn_reasons(model, matrix).collect()}
    assert len(top) == 3 * len(rows)
    for customer, reasons in everything.items():
        log_odds = model.fit.intercept + sum(r.contribution for r in reasons)
        assert reasons[0].churn_probability == pytest.approx(1 / (1 + np.exp(-log_odds)))
        assert all(r.value == rows[customer][r.feature] for r in reasons)
        largest = sorted((r.contribution for r in reasons), reverse=True)[:3]
        assert [top[customer, i].contribution for i in (1, 2, 3)] == largest
