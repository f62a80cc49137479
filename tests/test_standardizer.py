"""Centring and scaling of features."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnscope.operators import classification


def test_standardizer_of_constant_wide_and_missing_rows(spark):
    rows = pd.DataFrame({"same": [0.1] * 5, "zero": [0.0] * 5, "large": [1e9 + i for i in range(5)]})
    found = classification.fit_standardizer(spark.createDataFrame(rows).repartition(3), list(rows))
    assert found["same"] == (pytest.approx(0.1), 1.0) and found["zero"] == (0.0, 1.0)
    assert found["large"] == (1e9 + 2, pytest.approx(np.sqrt(2.0)))
    assert classification.fit_standardizer(spark.createDataFrame(rows).limit(0), list(rows))["large"] == (0.0, 1.0)
