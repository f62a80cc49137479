"""Forests and boosted trees don't depend on how the rows are spread, and split where the error falls most."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.operators import trees

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label is 1 where a > 0.5 and b > 0.3, with a tenth turned over; c is constant."""
    rng = np.random.default_rng(3)
    a, b, noise = rng.random((3, 3000))
    label = ((a > 0.5) & (b > 0.3)) ^ (noise < 0.1)
    data = [(i, float(a[i]), float(b[i]), 7.0, int(label[i])) for i in range(len(a))]
    return spark.createDataFrame(data, "id long, a double, b double, c double, label int").cache()


def test_trees_do_not_depend_on_partitions(rows):
    fits = [trees.fit_forest(df, FEATURES, (1.0, 2.0), 5, 4, 42) for df in (rows.repartition(2, "id"), rows.repartition(7, "a"))]
    # Both have fewer rows than a block of ranked values, but other partitions: only the bins' ends may move a little.
    assert np.mean(fits[0].feature[:, :3] == fits[1].feature[:, :3]) > 0.8
    one = [trees.fit_forest(df.coalesce(1), FEATURES, (1.0, 2.0), 5, 4, 42) for df in (rows, rows.orderBy("b"))]
    assert (one[0].feature == one[1].feature).all() and (one[0].threshold == one[1].threshold).all()


def test_first_splits_lower_the_error_most(rows):
    model = trees.fit_boosting(rows.coalesce(1), FEATURES, 12, 2, 0.1)
    table = rows.toPandas()
    y, best = table["label"] * 2.0 - 1, {}
    for i, f in enumerate(FEATURES):
        for cut in table[f].quantile(np.linspace(0, 1, 400)[1:-1]):
            left = table[f] <= cut
            if 0 < left.sum() < len(table):
                best[i, cut] = ((y[left] - y[left].mean()) ** 2).sum() + ((y[~left] - y[~left].mean()) ** 2).sum()
    feature, cut = min(best, key=best.get)
    assert model.feature[0, 0] == feature and model.threshold[0, 0] == pytest.approx(cut, abs=0.04)
    # The margins are those of the trees, also after the rows were built again from the stored ones.
    margin, y = trees._leaf_sums(table[FEATURES].to_numpy().T.copy(), model.feature[:11], model.threshold[:11], model.value[:11]), y.to_numpy()
    gradient = 4 * y / (1 + np.exp(2 * y * margin))
    assert model.value[11, 0] == pytest.approx(0.1 * gradient.mean(), abs=1e-9)
    assert model.importances[:, 2].sum() == 0
