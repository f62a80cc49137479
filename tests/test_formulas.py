"""Closed forms and metrics on worked examples."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.functions import bgnbd as formulas
from churnscope.functions.bgnbd import BgNbdParams, GammaGammaParams
from churnscope.functions.columns import ieee_div, risk_band, round_half_up
from churnscope.operators import metrics

EXAMPLE = BgNbdParams(r=0.243, alpha=4.414, a=0.793, b=2.426)


def test_p_alive_example(spark):
    df = spark.createDataFrame([(2.0, 30.43, 38.86), (0.0, 0.0, 38.86)], "x double, tx double, T double")
    got = [r[0] for r in df.select(formulas.p_alive(EXAMPLE, F.col("x"), F.col("tx"), F.col("T"))).collect()]
    assert got[0] == pytest.approx(0.726579, abs=1e-6)
    assert got[1] == 1.0


@pytest.mark.parametrize(
    "x, tx, T, t, want",
    [(2, 30.43, 38.86, 39, 1.226028), (0, 0, 38.86, 39, 0.195098), (900, 360, 364, 1080, 82.377952)],
)
def test_expected_purchases_examples(x, tx, T, t, want):
    g = formulas.expected_purchases_grid_np(EXAMPLE, np.array([x]), np.array([T]), np.array([t]))[0, 0]
    pa = 1.0 if x == 0 else 1 / (1 + EXAMPLE.a / (EXAMPLE.b + x - 1) * ((EXAMPLE.alpha + T) / (EXAMPLE.alpha + tx)) ** (EXAMPLE.r + x))
    assert pa * g == pytest.approx(want, abs=1e-6)


def test_expected_purchases_grow_with_horizon():
    g = formulas.expected_purchases_grid_np(EXAMPLE, np.array([0, 3, 40]), np.array([10, 100, 300]), np.arange(30, 1081, 30))
    assert np.all(np.diff(g, axis=1) >= 0)


def test_expected_spend_falls_back(spark):
    gg = GammaGammaParams(p=3.95, q=0.69, v=3.89)
    df = spark.createDataFrame([(0.0, 20.0), (2.0, 20.0)], "x double, m double")
    got = [r[0] for r in df.select(formulas.expected_avg_spend(gg, F.col("x"), F.col("m"))).collect()]
    assert got[0] == 20.0
    assert got[1] == pytest.approx(3.95 * (3.89 + 40.0) / (7.9 + 0.69 - 1))


def _scored(spark):
    return spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score double, label int")


def test_roc_and_average_precision_examples(spark):
    df = _scored(spark)
    assert metrics.roc_curve(df).collect()[0]["roc_auc"] == pytest.approx(0.75)
    assert metrics.pr_curve(df).collect()[0]["average_precision"] == pytest.approx(0.833333, abs=1e-6)


def test_one_class_gives_null_auc(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0)], "score double, label int")
    row = metrics.roc_curve(df).collect()[0]
    assert row["roc_auc"] is None and row["tpr"] is None


def test_small_scores_stay_apart(spark):
    df = spark.createDataFrame([(3e-15, 0), (2e-15, 1), (2e-15, 0), (0.5, 1)], "score double, label int")
    assert sorted(r["threshold"] for r in metrics.roc_curve(df).collect()) == [2e-15, 3e-15, 0.5]


def test_confusion_matrix_has_four_cells(spark):
    df = spark.createDataFrame([(0.5, 0), (0.9, 1)], "score double, label int")
    cells = {(r["actual"], r["predicted"]): r["count"] for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 0, (1, 1): 1}


def test_rounding_and_division(spark):
    df = spark.createDataFrame([(2.675, 1.0, 0.0), (-1.0, -1.0, 0.0), (0.0, 0.0, 0.0)], "x double, n double, d double")
    rows = df.select(round_half_up("x", 2).alias("r"), ieee_div("n", "d").alias("q")).collect()
    assert rows[0]["r"] == pytest.approx(2.68)
    assert rows[0]["q"] == float("inf") and rows[1]["q"] == float("-inf") and np.isnan(rows[2]["q"])


def test_risk_bands_use_strict_thresholds(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.5,), (0.7,), (None,)], "p double")
    got = [r[0] for r in df.select(risk_band("p")).collect()]
    assert got == ["Low Risk", "Medium Risk", "High Risk", "Critical Risk", None]
