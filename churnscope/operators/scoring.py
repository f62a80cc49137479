"""Batch scoring: the five customer scores for a whole customer table at once.

The single-customer service calls become joins on one key: the customer
master left-joined to the feature snapshot (active customers), the service
purchase summary (buyers) and the full-history Cox covariates (lapsed
buyers).  Model parameters are literals in the plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.bgnbd import BgNbdParams, GammaGammaParams
from churnscope.functions.columns import RISK_LEVELS, risk_band, round_half_up, sigmoid
from churnscope.operators import bgnbd, clv, features, survival
from churnscope.operators.churn_model import ChurnModel
from churnscope.operators.classification import pinned_margin
from churnscope.operators.features import COX_COVARIATES
from churnscope.operators.survival import CoxModel

# Service defaults for customers who never bought.
NO_PURCHASE_P_ALIVE = 0.5
NO_PURCHASE_CURVE = ((30, 0.85), (60, 0.70), (90, 0.55))
NO_PURCHASE_LIFETIME = 180.0
CURVE_DAYS = (30, 60, 90, 180, 365)


@dataclass
class ScoringModels:
    """Everything scoring needs: BG/NBD, Gamma-Gamma, churn model and Cox model.

    Without a fitted ``churn_model`` the pinned logistic score ``logit`` is used.
    """

    bg: BgNbdParams
    gg: GammaGammaParams
    logit: dict[str, float]
    cox: CoxModel
    churn_model: ChurnModel | None = None

    def with_churn(self, frame: DataFrame, prefix: str = "") -> DataFrame:
        """``frame`` with ``churn_probability`` from the snapshot columns named with ``prefix``."""
        if self.churn_model is not None:
            return self.churn_model.probabilities(frame, prefix).drop("raw_probability")
        return frame.withColumn("churn_probability", sigmoid(pinned_margin(self.logit, prefix)))


def cox_reference_matrix(tx: DataFrame, master: DataFrame, cutoff: dt.date, obs: dt.date) -> DataFrame:
    """Cox matrix of the survival table built from the snapshot at ``cutoff``."""
    snap = features.feature_snapshot(tx, cutoff)
    return survival.cox_matrix(survival.survival_table(snap, master, obs))


def scoring_frame(tx: DataFrame, master: DataFrame, obs: dt.date) -> DataFrame:
    """One row per master customer with snapshot, summary and full-history columns.

    Prefixes: ``s_`` snapshot (active customers), ``r_`` service summary
    (buyers), ``h_`` full-history covariates (buyers).
    """
    snap = features.feature_snapshot(tx, obs).select(
        "customer_id", *[F.col(c).alias(f"s_{c}") for c in features.FEATURE_COLUMNS],
        F.lit(True).alias("_active"),
    )
    rows = bgnbd.purchase_summary_rows(tx, obs).select(
        "customer_id", *[F.col(c).alias(f"r_{c}") for c in ("frequency", "recency", "T", "monetary_value", "total_spent")]
    )
    hist = survival.cox_full_history_features(tx, obs).select(
        "customer_id", *[F.col(c).alias(f"h_{c}") for c in COX_COVARIATES]
    )
    m = master.select("customer_id")
    j = m.join(snap, "customer_id", "left").join(rows, "customer_id", "left").join(hist, "customer_id", "left")
    j = j.withColumn(
        "status",
        F.when(F.col("_active"), F.lit("active"))
        .when(F.col("r_frequency").isNotNull(), F.lit("lapsed"))
        .otherwise(F.lit("no_purchases")),
    )
    # Cox covariates: snapshot values for active customers, full history otherwise.
    for c in COX_COVARIATES:
        j = j.withColumn(f"c_{c}", F.when(F.col("_active"), F.col(f"s_{c}")).otherwise(F.col(f"h_{c}")))
    return j


def _summary_cols(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "frequency": F.col("r_frequency"),
            "recency": F.col("r_recency"),
            "T": F.col("r_T"),
            "monetary_value": F.col("r_monetary_value"),
        }
    )


def batch_scores(frame: DataFrame, models: ScoringModels, months: int = 12) -> DataFrame:
    """Five unrounded scores per customer of ``frame`` (see :func:`scoring_frame`)."""
    status = F.col("status")
    # Customers without purchases have null summaries; their values are set below.
    scored = clv.clv_bgnbd(_summary_cols(models.with_churn(frame, "s_")), models.bg, models.gg, horizons=(months,))
    none = status == "no_purchases"
    return scored.select(
        "customer_id",
        "status",
        F.when(status == "active", F.col("churn_probability")).otherwise(F.lit(1.0)).alias("churn_probability"),
        F.when(none, F.lit(NO_PURCHASE_P_ALIVE)).otherwise(F.col("p_alive")).alias("p_alive"),
        F.when(none, F.lit(0.0)).otherwise(survival.median_lifetime(models.cox, "c_")).alias("expected_remaining_lifetime"),
        F.when(none, F.lit(0.0)).otherwise(F.col(f"clv_{months}m")).alias("clv_bgnbd"),
        F.when(none, F.lit(0.0))
        .otherwise(clv.clv_survival_empirical_value(models.cox, months, models.gg, prefix="c_"))
        .alias("clv_survival"),
    )


def rounded_scores(scores: DataFrame) -> DataFrame:
    """Probabilities to 4 places and other values to 2, rounding half up."""
    return scores.select(
        "customer_id",
        *[c for c in ("status",) if c in scores.columns],
        round_half_up("churn_probability", 4).alias("churn_probability"),
        round_half_up("p_alive", 4).alias("p_alive"),
        round_half_up("expected_remaining_lifetime", 2).alias("expected_remaining_lifetime"),
        round_half_up("clv_bgnbd", 2).alias("clv_bgnbd"),
        round_half_up("clv_survival", 2).alias("clv_survival"),
    )


def predict_churn(frame: DataFrame, models: ScoringModels, horizon_days: int = 60) -> DataFrame:
    if not 1 <= horizon_days <= 365:
        raise ValueError("horizon_days must be within 1..365")
    active = F.col("status") == "active"
    p = F.when(active, F.least(F.lit(1.0), F.col("churn_probability") * horizon_days / 60.0)).otherwise(F.lit(1.0))
    return models.with_churn(frame, "s_").select(
        "customer_id",
        F.lit(horizon_days).alias("horizon_days"),
        active.alias("is_active"),
        round_half_up(p, 4).alias("churn_probability"),
        risk_band(p, RISK_LEVELS).alias("risk_level"),
    )


def predict_survival(frame: DataFrame, models: ScoringModels) -> DataFrame:
    """Five-point curve and median lifetime from full-history covariates."""
    buyer = F.col("h_recency").isNotNull()
    curve = survival.survival_curve(models.cox, list(CURVE_DAYS), "h_")
    default = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(p).alias("prob")) for d, p in NO_PURCHASE_CURVE])
    return frame.select(
        "customer_id",
        F.when(buyer, F.lit("scored")).otherwise(F.lit("no_purchases")).alias("status"),
        F.when(buyer, curve).otherwise(default).alias("survival_curve"),
        F.when(buyer, survival.median_lifetime(models.cox, "h_"))
        .otherwise(F.lit(NO_PURCHASE_LIFETIME))
        .alias("expected_remaining_lifetime"),
    )


def estimate_clv(frame: DataFrame, models: ScoringModels, method: str = "bgnbd", months: int = 12) -> DataFrame:
    if method not in ("bgnbd", "survival"):
        raise ValueError("method must be 'bgnbd' or 'survival'")
    if not 1 <= months <= 36:
        raise ValueError("horizon_months must be within 1..36")
    buyers = _summary_cols(frame.where(F.col("status") != "no_purchases"))
    if method == "bgnbd":
        val = clv.clv_bgnbd(buyers, models.bg, models.gg, horizons=(months,)).select(
            "customer_id", F.col(f"clv_{months}m").alias("_clv")
        )
    else:
        val = buyers.select(
            "customer_id", clv.clv_survival_empirical_value(models.cox, months, models.gg, prefix="c_").alias("_clv")
        )
    out = frame.select("customer_id").join(val, "customer_id", "left")
    return out.select(
        "customer_id",
        F.lit(method).alias("method"),
        F.lit(months).alias("horizon_months"),
        round_half_up(F.coalesce("_clv", F.lit(0.0)), 2).alias("clv"),
    )


def customer_360(tx: DataFrame, cutoff: dt.date, models: ScoringModels) -> DataFrame:
    """One row per snapshot customer at ``cutoff`` with every model output."""
    snap = features.feature_snapshot(tx, cutoff)
    rows = bgnbd.purchase_summary_rows(tx, cutoff)
    val = clv.clv_bgnbd(rows, models.bg, models.gg, horizons=(12,))
    val = val.select(
        "customer_id",
        "p_alive",
        "expected_avg_profit",
        F.col("clv_12m").alias("clv_bgnbd_12m"),
        "frequency",
        "T",
        "monetary_value",
    )
    s = models.with_churn(snap).select(
        "customer_id",
        "RFM_score",
        "segment",
        "is_high_value",
        F.col("monetary").alias("_snap_monetary"),
        F.col("frequency").alias("_snap_frequency"),
        "label",
        *[F.col(c).alias(f"c_{c}") for c in COX_COVARIATES],
        "churn_probability",
    )
    j = s.join(
        val.select(
            "customer_id",
            "p_alive",
            "expected_avg_profit",
            "clv_bgnbd_12m",
            F.col("frequency").alias("r_frequency"),
            F.col("T").alias("r_T"),
            F.col("monetary_value").alias("r_monetary_value"),
        ),
        "customer_id",
        "left",
    )
    s60 = F.exp(F.lit(-models.cox.cumulative_hazard_at(60)) * models.cox.risk("c_"))
    j = j.withColumn("_s60", s60)
    surv = _summary_cols(j.withColumn("r_recency", F.lit(None)))
    surv = surv.withColumn("_clv_surv", clv.clv_survival_empirical_value(models.cox, 12, models.gg, prefix="c_"))
    bg_clv = F.coalesce("clv_bgnbd_12m", "_snap_monetary")
    return surv.select(
        "customer_id",
        "churn_probability",
        F.coalesce("p_alive", F.lit(0.5)).alias("p_alive"),
        F.coalesce("expected_avg_profit", "_snap_monetary").alias("expected_avg_profit"),
        bg_clv.alias("clv_bgnbd_12m"),
        F.coalesce("_s60", F.lit(0.5)).alias("s_60"),
        F.coalesce(F.lit(1.0) - F.col("_s60"), F.lit(0.5)).alias("churn_risk_60d"),
        F.coalesce("_clv_surv", bg_clv).alias("clv_survival_12m"),
        "RFM_score",
        "segment",
        "is_high_value",
        F.col("_snap_monetary").cast("double").alias("monetary"),
        F.col("_snap_frequency").cast("bigint").alias("frequency"),
        "label",
    )
