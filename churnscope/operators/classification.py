"""Churn classifiers: model matrix, scaling, fits, calibration and scores.

The model matrix keeps the 48 features as columns (and an ``array<double>``
for export); scaling statistics are one aggregation whose 96 numbers become
literals; every classifier is fitted by sums that Spark adds up over all rows.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import finite_or_zero, sigmoid
from churnscope.operators.features import FEATURE_COLUMNS
from churnscope.operators.logistic import LogisticFit, fit_weighted_logistic
from churnscope.operators.ranking import attach_scalars
from churnscope.operators.trees import TreeModel, fit_boosting, fit_forest


def model_matrix(snapshot: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Key, the features in model order with null/NaN/±inf as 0, and the label."""
    return snapshot.select(
        "customer_id",
        "snapshot_date",
        *[finite_or_zero(c).alias(c) for c in features],
        F.col("label").cast("int").alias("label"),
    )


def as_array(matrix: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    return matrix.select(
        "customer_id", "snapshot_date", F.array(*[F.col(c) for c in features]).alias("features"), "label"
    )


def fit_standardizer(matrix: DataFrame, features: list[str] = FEATURE_COLUMNS) -> dict[str, tuple[float, float]]:
    """Mean and population std (1 when 0) of each feature over the given rows."""
    # One vector aggregate: separate ones for each feature are too many for compiled code.
    summary = Summarizer.metrics("count", "mean", "variance").summary(F.col("fv")).alias("s")
    # The summary fails without rows; with a grouping key there is no group then.
    found = _vectorised(matrix.select(*features), features).groupBy(F.lit(1)).agg(summary).first()
    if found is None:
        return {c: (0.0, 1.0) for c in features}
    n = found.s["count"]
    out = {}
    for c, m, v in zip(features, found.s["mean"].tolist(), found.s["variance"].tolist(), strict=True):
        s = math.sqrt(v * (n - 1) / n)
        out[c] = (m, s if s > 0 and math.isfinite(s) else 1.0)
    return out


def standardizer_table(spark, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    rows = [(c, i, m, s) for i, (c, (m, s)) in enumerate(scaler.items())]
    return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")


def standardized(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> list[Column]:
    return [((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in scaler.items()]


def with_class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == 1).alias("_n1"),
        F.count_if(F.col(label) == 0).alias("_n0"),
    )
    out = attach_scalars(df, counts)
    return out.withColumn(
        "weight",
        F.when(F.col(label) == 1, F.col("_n") / (2.0 * F.col("_n1"))).otherwise(F.col("_n") / (2.0 * F.col("_n0"))),
    ).drop("_n", "_n1", "_n0")


def _vectorised(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="fv", handleInvalid="keep").transform(df)


def _class_sizes(df: DataFrame) -> tuple[int, int]:
    """Rows with label 0 and with label 1."""
    sizes = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    if len([k for k in sizes if k is not None]) < 2:
        raise ValueError("training rows hold a single class; a churn classifier needs both")
    return sizes[0], sizes[1]


def fit_logistic(train: DataFrame, scaler: dict[str, tuple[float, float]], features: list[str] = FEATURE_COLUMNS):
    """Class-balanced L2 logistic regression on standardised features (C = 1).

    Minimises 0.5 |beta|^2 + C * sum w_i logloss_i with weights n / (2 n_class)
    and an unpenalised intercept, by Newton's method (the optimum is unique).
    """
    data = with_class_weights(train.select(*standardized(train, scaler), "label"))
    _class_sizes(data)
    return fit_weighted_logistic(data, [F.col(c) for c in features], F.col("label"), F.col("weight"), l2=1.0)


def logistic_coefficients(model: LogisticFit, features: list[str] = FEATURE_COLUMNS) -> list[tuple[str, float]]:
    return [("intercept", float(model.intercept))] + list(zip(features, [float(c) for c in model.coef]))


def fit_random_forest(train: DataFrame, features: list[str] = FEATURE_COLUMNS, seed: int = 42) -> TreeModel:
    """100 trees of depth 10 in which both classes weigh the same."""
    sizes = _class_sizes(train)
    weights = tuple(sum(sizes) / (2.0 * n) for n in sizes)
    return fit_forest(train, features, weights, trees=100, depth=10, seed=seed)


def fit_gradient_boosting(train: DataFrame, features: list[str] = FEATURE_COLUMNS) -> TreeModel:
    """100 trees of depth 5 with learning rate 0.1.  Nothing is drawn at random, so there is no seed."""
    _class_sizes(train)
    return fit_boosting(train, features, trees=100, depth=5, rate=0.1)


def predict_proba(model, matrix: DataFrame, scaler=None, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Probability of churn (class 1) for each row of a model matrix."""
    cols = standardized(matrix, scaler) if scaler else [F.col(c) for c in features]
    data = matrix.select("customer_id", "snapshot_date", "label", *cols)
    margin = model.margin([F.col(c) for c in features])
    if isinstance(model, LogisticFit):
        return data.select("customer_id", "snapshot_date", "label", sigmoid(margin).alias("score"), margin.alias("raw_score"))
    scored = data.select("customer_id", "snapshot_date", "label", margin.alias("raw_score"))
    return scored.withColumn("score", model.probability(F.col("raw_score")))


# --------------------------------------------------------------------------- pinned logistic score


def pinned_margin(params: dict[str, float], prefix: str = "") -> Column:
    """intercept + sum of pinned coefficients x raw feature values, from columns with ``prefix``."""
    m = F.lit(float(params.get("intercept", 0.0)))
    for name, coef in params.items():
        if name != "intercept":
            m = m + F.lit(float(coef)) * F.col(prefix + name).cast("double")
    return m


def pinned_churn_probability(snapshot: DataFrame, params: dict[str, float]) -> DataFrame:
    return snapshot.select("customer_id", sigmoid(pinned_margin(params)).alias("churn_probability"))


def fit_platt(scored: DataFrame, margin: str = "margin", label: str = "label") -> dict:
    """Sigmoid p = 1 / (1 + exp(A f + B)) fitted to Platt's soft targets.

    An unregularised one-feature logistic regression on the soft targets finds
    the unique optimum of the cross-entropy.
    """
    counts = scored.agg(
        F.count_if(F.col(label) == 1).alias("n_pos"), F.count_if(F.col(label) == 0).alias("n_neg")
    ).collect()[0]
    n_pos, n_neg = int(counts["n_pos"]), int(counts["n_neg"])
    t_pos = (n_pos + 1.0) / (n_pos + 2.0)
    t_neg = 1.0 / (n_neg + 2.0)
    t = F.when(F.col(label) == 1, F.lit(t_pos)).otherwise(F.lit(t_neg))
    fit = fit_weighted_logistic(scored, [F.col(margin)], t, F.lit(1.0), l2=0.0)
    return {"a": -float(fit.coef[0]), "b": -float(fit.intercept), "n_pos": n_pos, "n_neg": n_neg}


def platt_probability(margin: Column, a: float, b: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * margin + F.lit(b)))


# --------------------------------------------------------------------------- diagnostics


def feature_label_correlation(matrix: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Pearson correlation of each feature with the label, ranked by size; null where either is constant."""
    # The rows are read once, by one vector aggregate for each label: a covariance and two deviations
    # for every feature are too many aggregates for compiled code.
    summary = Summarizer.metrics("count", "mean", "variance").summary(F.col("fv")).alias("s")
    labelled = _vectorised(matrix.where(F.col("label").isNotNull()).select("label", *features), features)
    sides = [(float(r.label), r.s["count"], r.s["mean"].toArray(), r.s["variance"].toArray()) for r in labelled.groupBy("label").agg(summary).collect()]
    n = sum(size for _, size, _, _ in sides)
    within = sum(((size - 1) * variance for _, size, _, variance in sides), np.zeros(len(features)))
    # Differences between the labels' means, not from a common mean: they are exactly 0 for constant features.
    gaps = [(m * k / n, y - z, mean - other) for (y, m, mean, _), (z, k, other, _) in combinations(sides, 2)]
    squares = within + sum(w * x * x for w, _, x in gaps)
    products, label_squares = sum(w * y * x for w, y, x in gaps), sum(w * y * y for w, y, _ in gaps)
    rows = [(c, float(products[i] / math.sqrt(squares[i] * label_squares)) if gaps and squares[i] > 0 else None) for i, c in enumerate(features)]
    long = matrix.sparkSession.createDataFrame(rows, "feature string, corr double")
    # 48 rows: a global window over them is a single small task.
    from pyspark.sql import Window

    # Features that repeat each other have equal correlations up to rounding
    # noise; compare magnitudes to 12 decimals so such ties fall back to the name.
    w = Window.orderBy(F.round(F.abs("corr"), 12).desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_importance(coefs: DataFrame, k: int = 20) -> DataFrame:
    from pyspark.sql import Window

    feats = coefs.where(F.col("term") != "intercept").select(
        F.col("term").alias("feature"), "coefficient", F.abs("coefficient").alias("abs_coefficient")
    )
    # One row per feature (48): ranking them is a single small task.
    w = Window.orderBy(F.col("abs_coefficient").desc(), F.col("feature"))
    return (
        feats.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("feature", "coefficient", "abs_coefficient", F.exp("coefficient").alias("odds_ratio"), "rank")
    )
