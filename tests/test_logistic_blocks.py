"""Rows packed for the logistic fit."""

from __future__ import annotations

import numpy as np
import pandas as pd

from churnscope.operators import logistic


def test_rows_of_a_fit_are_packed_in_small_blocks():
    rows = pd.DataFrame(np.random.default_rng(1).random((2500, 4)), columns=["x0", "x1", "_t", "_w"])
    [packed] = logistic._blocks(iter([rows]))
    blocks = [np.frombuffer(b).reshape(4, -1).T for b in packed["block"]]
    assert [len(b) for b in blocks] == [1000, 1000, 500]
    assert np.array_equal(np.vstack(blocks), rows.to_numpy())
