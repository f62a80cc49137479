"""Churn classifiers from fit to use: compare, choose, calibrate, save, load and score."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import finite_or_zero, sigmoid
from churnscope.operators import classification, metrics
from churnscope.operators.features import FEATURE_COLUMNS, HORIZON_DAYS
from churnscope.operators.logistic import LogisticFit
from churnscope.operators.trees import TreeModel

LOGISTIC, FOREST, BOOSTING = "logistic_regression", "random_forest", "gradient_boosting"
#: Margins are held within this size for calibration: beyond it the probability is 0 or 1 to double precision.
LARGEST_MARGIN = 30.0


@dataclass
class ChurnModel:
    """A fitted classifier with the preparation of its features and, once fitted, its calibration."""

    name: str
    fit: object
    scaler: dict[str, tuple[float, float]] | None = None
    calibration: tuple[float, float] | None = None

    def predict(self, frame: DataFrame, prefix: str = "") -> DataFrame:
        """``frame`` with the probability ``score`` and ``own_score``, the value that calibration maps.

        That is the margin, or the probability for the forest, which has no margin.  Features
        come from the columns named with ``prefix``; null, NaN and infinite ones count as 0.
        """
        columns = [finite_or_zero(prefix + c) for c in FEATURE_COLUMNS]
        if self.name == LOGISTIC:
            margin = self.fit.margin([(x - m) / s for x, (m, s) in zip(columns, self.scaler.values(), strict=True)])
            found = frame.withColumn("_margin", margin).withColumn("score", sigmoid(F.col("_margin")))
        else:
            found = frame.withColumn("_margin", self.fit.margin(columns)).withColumn("score", self.fit.probability(F.col("_margin")))
        held = F.greatest(F.lit(-LARGEST_MARGIN), F.least(F.lit(LARGEST_MARGIN), F.col("_margin")))
        own = F.col("score") if self.name == FOREST else held
        return found.withColumn("own_score", own).drop("_margin")

    def calibrated(self, matrix: DataFrame) -> ChurnModel:
        """This model with a sigmoid fitted to its scores of ``matrix``."""
        fit = classification.fit_platt(self.predict(matrix), "own_score")
        return replace(self, calibration=(fit["a"], fit["b"]))

    def probabilities(self, frame: DataFrame, prefix: str = "") -> DataFrame:
        """``frame`` with ``raw_probability`` and the calibrated ``churn_probability``, strictly between 0 and 1."""
        p = F.col("score") if self.calibration is None else classification.platt_probability(F.col("own_score"), *self.calibration)
        inside = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), p))
        found = self.predict(frame, prefix).withColumn("churn_probability", inside)
        return found.withColumnRenamed("score", "raw_probability").drop("own_score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        a, b = self.calibration or (None, None)
        about = spark.createDataFrame([(self.name, a, b)], "name string, a double, b double")
        about.coalesce(1).write.parquet(f"{path}/about")
        means = self.scaler or {c: (0.0, 1.0) for c in FEATURE_COLUMNS}
        coef = self.fit.coef.tolist() if self.name == LOGISTIC else [None] * len(means)
        rows = [(i, c, m, s, w) for i, ((c, (m, s)), w) in enumerate(zip(means.items(), coef, strict=True))]
        if self.name == LOGISTIC:
            rows.append((-1, "intercept", 0.0, 1.0, self.fit.intercept))
        else:
            self.fit.save(spark, f"{path}/trees")
        features = spark.createDataFrame(rows, "position int, feature string, mean double, scale double, coefficient double")
        features.coalesce(1).write.parquet(f"{path}/features")

    @staticmethod
    def load(spark: SparkSession, path: str) -> ChurnModel:
        """The model saved at ``path``; a missing part, or features other than today's, are errors."""
        about = spark.read.parquet(f"{path}/about").first()
        rows = spark.read.parquet(f"{path}/features").orderBy("position").collect()
        features = [r for r in rows if r.position >= 0]
        if [r.feature for r in features] != FEATURE_COLUMNS:
            raise ValueError(f"the model at {path} was fitted to other features")
        calibration = None if about.a is None else (about.a, about.b)
        if about.name != LOGISTIC:
            return ChurnModel(about.name, TreeModel.load(spark, f"{path}/trees"), None, calibration)
        fit = LogisticFit(rows[0].coefficient, np.array([r.coefficient for r in features]), 0.0, True, 0)
        return ChurnModel(LOGISTIC, fit, {r.feature: (r.mean, r.scale) for r in features}, calibration)


def fit_models(train: DataFrame, names: Iterable[str] = (LOGISTIC, FOREST, BOOSTING)) -> list[ChurnModel]:
    """The named classifiers, fitted to a model matrix; it is read many times, so persist it."""
    fits = {FOREST: classification.fit_random_forest, BOOSTING: classification.fit_gradient_boosting}
    models = []
    for name in names:
        scaler = classification.fit_standardizer(train) if name == LOGISTIC else None
        models.append(ChurnModel(name, fits[name](train) if scaler is None else classification.fit_logistic(train, scaler), scaler))
    return models


def churn_reasons(model: ChurnModel, matrix: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` features that raise each customer's churn score of a logistic model most.

    A feature contributes its coefficient times the standardised value; the intercept and all
    contributions add up to the log-odds of ``churn_probability``.
    """
    parts = [
        F.struct((F.lit(float(b)) * (F.col(c) - m) / s).alias("contribution"), F.lit(c).alias("feature"), F.col(c).alias("value"))
        for b, (c, (m, s)) in zip(model.fit.coef, model.scaler.items(), strict=True)
    ]
    top = F.slice(F.sort_array(F.array(*parts), asc=False), 1, k)
    found = model.predict(matrix).select("customer_id", F.col("score").alias("churn_probability"), F.posexplode(top).alias("rank", "x"))
    return found.select("customer_id", (F.col("rank") + 1).alias("rank"), "x.feature", "x.value", "x.contribution", "churn_probability")


def quality(scored: DataFrame) -> tuple[float | None, float | None, float | None]:
    """ROC-AUC, average precision and Brier score of ``score`` against ``label``."""
    ranked, brier = metrics.roc_auc_value(scored).first(), metrics.brier_score(scored).first()
    return ranked.roc_auc, ranked.average_precision, brier.brier


def compare(models: Sequence[ChurnModel], test: DataFrame) -> tuple[DataFrame, ChurnModel]:
    """Test metrics of each model with ``is_best``, and the best: the highest average precision, the earlier on ties."""
    found = [quality(m.predict(test)) for m in models]
    best = max(range(len(models)), key=lambda i: (-1.0 if found[i][1] is None else found[i][1], -i))
    rows = [(m.name, *values, i == best) for i, (m, values) in enumerate(zip(models, found, strict=True))]
    schema = "model string, roc_auc double, average_precision double, brier double, is_best boolean"
    return test.sparkSession.createDataFrame(rows, schema), models[best]


def walk_forward(matrix: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Fit the logistic model before each cutoff on labels known by then, and test it on that cutoff's customers.

    ``matrix`` is a model matrix of several cutoffs; it is read many times, so persist it.  A
    cutoff is tested if an earlier one's labels were complete before it.  Where the training
    rows hold one label only, there is no model and the metrics are null.
    """
    counts = matrix.groupBy("snapshot_date").agg(F.count("*").alias("n"), F.sum("label").alias("churned")).collect()
    about = {r.snapshot_date: r for r in counts}  # one row per cutoff
    rows = []
    for cutoff in sorted(about):
        known = [c for c in about if c + dt.timedelta(days=horizon) < cutoff]
        if not known:
            continue
        size, churned = sum(about[c].n for c in known), sum(about[c].churned for c in known)
        found = (None, None, None)
        if 0 < churned < size:
            [model] = fit_models(matrix.where(F.col("snapshot_date").isin(known)), [LOGISTIC])
            found = quality(model.predict(matrix.where(F.col("snapshot_date") == F.lit(cutoff))))
        rows.append((cutoff, len(known), size, about[cutoff].n, about[cutoff].churned / about[cutoff].n, *found))
    schema = "test_cutoff date, train_cutoffs int, train_rows long, test_rows long, churn_rate double, roc_auc double, average_precision double, brier double"
    return matrix.sparkSession.createDataFrame(rows, schema)
