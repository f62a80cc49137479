"""Correlation of features with the churn label."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnscope.operators import classification


def test_correlations_equal_numpy_and_read_the_rows_once(spark):
    rng = np.random.default_rng(5)
    label = rng.integers(0, 2, 400)
    rows = pd.DataFrame({"same": [0.1] * 400, "large": 1e6 + label + rng.normal(size=400), "down": -3.0 * label, "noise": rng.normal(size=400), "label": label})
    features = list(rows)[:-1]
    found = classification.feature_label_correlation(spark.createDataFrame(rows).repartition(3), features)
    # The result holds the figures: using it again does not aggregate the rows again.
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    by_name = {r.feature: r for r in found.collect()}
    for c in features[1:]:
        assert by_name[c].corr == pytest.approx(np.corrcoef(rows[c], label)[0, 1], abs=1e-9), c
    assert by_name["same"].corr is None and by_name["same"].rank == 4 and by_name["down"].rank == 1
    one_label = classification.feature_label_correlation(spark.createDataFrame(rows[label == 1]), features)
    assert {r.corr for r in one_label.collect()} == {None}
    assert {r.corr for r in classification.feature_label_correlation(spark.createDataFrame(rows).limit(0), features).collect()} == {None}
