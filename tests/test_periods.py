"""Statistics of purchases read in batches, against plain NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from churnscope.functions import periods
from churnscope.operators import features


def test_no_customer_is_divided_between_batches():
    ids = ["a", "a", "b", "b", "b", "b", "b", "c", "d", "d"]
    whole = pa.RecordBatch.from_pydict({"customer_id": ids, "line": list(range(10))})
    for size in (1, 2, 3, 7, 20):
        parts = [*periods.whole_customers(iter([whole.slice(i, size) for i in range(0, 10, size)]))]
        assert [x for p in parts for x in p["line"].to_pylist()] == list(range(10))
        seen = [set(p["customer_id"].to_pylist()) for p in parts]
        assert sum(map(len, seen)) == len(set.union(*seen)) == 4


def test_snapshots_do_not_depend_on_batches_or_busy_days(spark):
    rng = np.random.default_rng(5)
    start = dt.date(2025, 1, 5)
    rows = [(f"c{i % 9}", start + dt.timedelta(days=int(d)), float(a)) for i, (d, a) in enumerate(zip(rng.integers(0, 150, 300), rng.integers(1, 9, 300)))]
    tx = spark.createDataFrame(rows, "customer_id string, transaction_date date, amount double").repartition(3)
    cutoffs = [dt.date(2025, 3, 31), dt.date(2025, 4, 30)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)

    def found():
        return features.training_snapshots(tx, cutoffs).toPandas().sort_values(["snapshot_date", "customer_id"], ignore_index=True)

    whole = found()
    try:
        spark.conf.set(size, "7")
        pd.testing.assert_frame_equal(found(), whole)
    finally:
        spark.conf.set(size, before)
    for r in whole.itertuples():
        mine = sorted((d, a) for c, d, a in rows if c == r.customer_id and 0 < (r.snapshot_date - d).days <= 90)
        amounts, gaps = [a for _, a in mine], [(b[0] - a[0]).days for a, b in zip(mine, mine[1:])]
        assert r.frequency == len(mine) and r.median_transaction == np.median(amounts)
        assert r.std_transaction == pytest.approx(np.std(amounts, ddof=1))
        assert (r.min_interval, r.max_interval, r.last_interval) == (min(gaps), max(gaps), gaps[-1])
        assert r.std_interval == pytest.approx(np.std(gaps))
