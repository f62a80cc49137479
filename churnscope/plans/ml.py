"""Spark ML wrappers: the snapshot as a Transformer, the lifetime models as Estimators.

Each Estimator fits with the Spark aggregations of its operator module and
returns a Model that can also be built directly from given parameters (for
pinned or reloaded models) and scores a DataFrame with native expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import bgnbd as formulas
from churnscope.functions.bgnbd import BgNbdParams, GammaGammaParams
from churnscope.operators import bgnbd, features, gamma_gamma, survival
from churnscope.operators.features import COX_COVARIATES
from churnscope.operators.survival import CoxModel


class FeatureSnapshotTransformer(Transformer):
    """Purchases -> point-in-time feature snapshot at ``observationDate``.

    ``fit`` learns nothing, so this is a Transformer.
    """

    observationDate = Param(Params._dummy(), "observationDate", "cutoff date (ISO yyyy-mm-dd)", TypeConverters.toString)
    history = Param(Params._dummy(), "history", "history window in days", TypeConverters.toInt)
    horizon = Param(Params._dummy(), "horizon", "label horizon in days", TypeConverters.toInt)

    @keyword_only
    def __init__(self, observationDate: str = "2026-01-01", history: int = 90, horizon: int = 60):
        super().__init__()
        self._setDefault(observationDate="2026-01-01", history=90, horizon=60)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        obs = dt.date.fromisoformat(self.getOrDefault(self.observationDate))
        return features.feature_snapshot(dataset, obs, self.getOrDefault(self.history), self.getOrDefault(self.horizon))


class _Penalized(Params):
    penalizer = Param(Params._dummy(), "penalizer", "L2 penalty coefficient", TypeConverters.toFloat)


class BgNbdModel(Model):
    """Adds ``p_alive`` to a purchase summary (frequency, recency, T)."""

    def __init__(self, params: BgNbdParams | None = None):
        super().__init__()
        self.params_ = params

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return bgnbd.with_p_alive(dataset, self.params_)

    def expected_purchases(self, dataset: DataFrame, horizons=(30, 60, 90)) -> DataFrame:
        return bgnbd.expected_purchases(dataset, self.params_, horizons)


class BgNbdEstimator(Estimator, _Penalized):
    @keyword_only
    def __init__(self, penalizer: float = 0.01):
        super().__init__()
        self._setDefault(penalizer=0.01)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> BgNbdModel:
        fit = bgnbd.fit_bgnbd(dataset, self.getOrDefault(self.penalizer))
        return BgNbdModel(BgNbdParams.from_dict(fit))


class GammaGammaModel(Model):
    """Adds ``expected_avg_profit`` to a summary (frequency, monetary_value)."""

    def __init__(self, params: GammaGammaParams | None = None):
        super().__init__()
        self.params_ = params

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "expected_avg_profit",
            formulas.expected_avg_spend(self.params_, F.col("frequency"), F.col("monetary_value")),
        )


class GammaGammaEstimator(Estimator, _Penalized):
    @keyword_only
    def __init__(self, penalizer: float = 0.01):
        super().__init__()
        self._setDefault(penalizer=0.01)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> GammaGammaModel:
        fit = gamma_gamma.fit_gamma_gamma(dataset, self.getOrDefault(self.penalizer))
        return GammaGammaModel(GammaGammaParams(fit["p"], fit["q"], fit["v"]))


class CoxPHModel(Model):
    """Adds survival probabilities at 30/60/90/180/365 days and the median lifetime."""

    def __init__(self, model: CoxModel | None = None):
        super().__init__()
        self.model_ = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = self.model_
        out = dataset
        for t in survival.SURVIVAL_TIMES:
            out = out.withColumn(f"s_{t}", F.exp(F.lit(-m.cumulative_hazard_at(t)) * m.risk()))
        return out.withColumn("median_lifetime", survival.median_lifetime(m))


class CoxPHEstimator(Estimator, _Penalized):
    """Ridge Cox regression on a matrix with duration, event and the covariates."""

    @keyword_only
    def __init__(self, penalizer: float = 0.01):
        super().__init__()
        self._setDefault(penalizer=0.01)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CoxPHModel:
        return CoxPHModel(survival.fit_cox(dataset, COX_COVARIATES, self.getOrDefault(self.penalizer)))
