"""The churn model ranks held-out customers better than chance."""

from __future__ import annotations

from churnscope.operators import classification, features, metrics
from churnscope.plans import inputs


def test_logistic_beats_chance_on_later_snapshot(spark, data_root):
    tx = inputs.purchases(spark, f"{data_root}/sf0.01")
    train = classification.model_matrix(features.training_snapshots(tx, features.TRAIN_CUTOFFS)).cache()
    test = classification.model_matrix(features.feature_snapshot(tx, features.TEST_CUTOFF))
    scaler = classification.fit_standardizer(train)
    model = classification.fit_logistic(train, scaler)
    held_out = metrics.roc_auc_value(classification.predict_proba(model, test, scaler)).collect()[0]
    base_rate = test.agg({"label": "avg"}).collect()[0][0]
    assert held_out["roc_auc"] > 0.7
    assert held_out["average_precision"] > base_rate
