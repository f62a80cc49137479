"""Spark ML wrappers give the same results as the operators they wrap."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnscope.functions.bgnbd import BgNbdParams
from churnscope.operators import bgnbd, features
from churnscope.plans import inputs
from churnscope.plans.ml import BgNbdModel, FeatureSnapshotTransformer, GammaGammaEstimator


def test_snapshot_transformer_equals_function(spark, data_root):
    tx = inputs.purchases(spark, f"{data_root}/sf0.001")
    got = FeatureSnapshotTransformer(observationDate="2025-10-31").transform(tx)
    want = features.feature_snapshot(tx, dt.date(2025, 10, 31))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_models_from_given_parameters(spark, data_root):
    tx = inputs.purchases(spark, f"{data_root}/sf0.001")
    summary = bgnbd.purchase_summary_rows(tx, dt.date(2026, 1, 1))
    model = BgNbdModel(BgNbdParams(3.18, 29.6, 0.24, 2.28))
    pa = model.transform(summary).agg(F.min("p_alive"), F.max("p_alive")).collect()[0]
    assert 0.0 < pa[0] <= pa[1] <= 1.0


def test_gamma_gamma_estimator(spark, data_root):
    tx = inputs.purchases(spark, f"{data_root}/sf0.001")
    summary = bgnbd.purchase_summary(tx, dt.date(2025, 12, 31))
    model = GammaGammaEstimator(penalizer=0.01).fit(summary)
    assert model.params_.p > 0 and model.params_.q > 0 and model.params_.v > 0
    out = model.transform(summary.where("frequency > 0 AND monetary_value > 0"))
    assert out.where(F.col("expected_avg_profit").isNull()).count() == 0
