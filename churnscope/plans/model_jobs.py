"""Runnable jobs for models, lifetime value, scoring and retention.

Like :mod:`churnscope.plans.jobs`, every function takes a session and the
folder of input tables.  Pinned parameters come from ``model_params``; the
Cox model's scaling and baseline come from the survival table of the test
snapshot (cutoff 2025-10-31, observed at 2026-01-01).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.bgnbd import BgNbdParams, GammaGammaParams
from churnscope.operators import (
    bgnbd,
    churn_model,
    classification,
    clv,
    features,
    gamma_gamma,
    metrics,
    monitoring,
    retention,
    scoring,
    survival,
)
from churnscope.functions.columns import RISK_LEVELS, risk_band, significant
from churnscope.operators.features import MONTH_ENDS, TEST_CUTOFF, TRAIN_CUTOFFS
from churnscope.plans import inputs
from churnscope.plans.inputs import OBS, SUMMARY_END
from churnscope.session import output_root, stored
from churnscope.sources import tables


def pinned_models(spark: SparkSession, base_dir: str, tx: DataFrame | None = None, master: DataFrame | None = None):
    """Scoring models from the pinned parameter table."""
    p = inputs.params(spark, base_dir)
    tx = tx if tx is not None else inputs.purchases(spark, base_dir)
    master = master if master is not None else inputs.master(spark, base_dir)
    ref = scoring.cox_reference_matrix(tx, master, TEST_CUTOFF, OBS)
    cox = survival.pinned_model(ref, p.get("cox", {}))
    return scoring.ScoringModels(
        bg=BgNbdParams.from_dict(p["bgnbd"]),
        gg=GammaGammaParams.from_dict(p["gamma_gamma"]),
        logit=p["churn_logit"],
        cox=cox,
    )


# --------------------------------------------------------------------------- churn classifier


def _test_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test snapshot (cutoff 2025-10-31) scored with the pinned logistic model."""
    logit = inputs.params(spark, base_dir)["churn_logit"]
    snap = features.feature_snapshot(inputs.purchases(spark, base_dir), TEST_CUTOFF)
    margin = classification.pinned_margin(logit)
    return snap.select(
        "customer_id",
        "label",
        "total_spent",
        "monetary",
        margin.alias("margin"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("score"),
    )


def churn_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    logit = inputs.params(spark, base_dir)["churn_logit"]
    snap = features.feature_snapshot(inputs.purchases(spark, base_dir), OBS)
    return classification.pinned_churn_probability(snap, logit)


def churn_risk_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.churn_risk_bands(churn_probability(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_curve(_test_scored(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.pr_curve(_test_scored(spark, base_dir))


def brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.brier_score(_test_scored(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_test_scored(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.classification_report(_test_scored(spark, base_dir))


def reliability_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.reliability_curve(_test_scored(spark, base_dir))


def risk_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.risk_band_summary(_test_scored(spark, base_dir))


def _platt_fit(spark: SparkSession, base_dir: str) -> dict:
    logit = inputs.params(spark, base_dir)["churn_logit"]
    train = features.training_snapshots(inputs.purchases(spark, base_dir), TRAIN_CUTOFFS)
    return classification.fit_platt(train.select("label", classification.pinned_margin(logit).alias("margin")))


def platt_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    fit = _platt_fit(spark, base_dir)
    return spark.createDataFrame(
        [(fit["a"], fit["b"], fit["n_pos"], fit["n_neg"])], "a double, b double, n_pos bigint, n_neg bigint"
    )


def calibration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    fit = _platt_fit(spark, base_dir)
    scored = _test_scored(spark, base_dir)
    after = scored.withColumn("score", classification.platt_probability(F.col("margin"), fit["a"], fit["b"]))
    rows = {}
    for name, df in (("before", scored), ("after", after)):
        m = metrics.roc_auc_value(df).collect()[0]
        b = metrics.brier_score(df).collect()[0]
        rows[name] = {"roc_auc": m["roc_auc"], "average_precision": m["average_precision"], "brier": b["brier"]}
    out = []
    for metric in ("roc_auc", "average_precision", "brier"):
        bf, af = rows["before"][metric], rows["after"][metric]
        change = None if bf is None or af is None else af - bf
        imp = 100.0 * (bf - af) / bf if metric == "brier" and bf else None
        out.append((metric, bf, af, change, imp))
    return spark.createDataFrame(
        out, "metric string, before double, after double, change double, improvement_pct double"
    )


def _train_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.model_matrix(features.training_snapshots(inputs.purchases(spark, base_dir), TRAIN_CUTOFFS))


def model_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.as_array(_train_matrix(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.standardizer_table(spark, classification.fit_standardizer(_train_matrix(spark, base_dir)))


def feature_label_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.feature_label_correlation(_train_matrix(spark, base_dir))


def _logistic(spark: SparkSession, base_dir: str):
    train = _train_matrix(spark, base_dir).cache()
    scaler = classification.fit_standardizer(train)
    return classification.fit_logistic(train, scaler), scaler


def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _ = _logistic(spark, base_dir)
    return spark.createDataFrame(classification.logistic_coefficients(model), "term string, coefficient double")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.feature_importance(fit_logistic(spark, base_dir))


def _tree_importances(spark: SparkSession, model) -> DataFrame:
    imp = model.feature_importances().tolist()
    rows = [(f, float(v)) for f, v in zip(features.FEATURE_COLUMNS, imp)]
    return spark.createDataFrame(rows, "feature string, importance double")


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature importances of the class-weighted forest."""
    model = classification.fit_random_forest(_matrix(inputs.purchases(spark, base_dir), TRAIN_CUTOFFS))
    return _tree_importances(spark, model)


def fit_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature importances of the boosted trees."""
    model = classification.fit_gradient_boosting(_matrix(inputs.purchases(spark, base_dir), TRAIN_CUTOFFS))
    return _tree_importances(spark, model)


def _matrix(tx: DataFrame, cutoffs: list) -> DataFrame:
    """The model matrix at ``cutoffs``, persisted because every fit reads it many times."""
    matrix = classification.model_matrix(features.training_snapshots(tx, cutoffs))
    return matrix.persist(StorageLevel.MEMORY_AND_DISK)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three classifiers on the test snapshot; the best has the highest average precision."""
    tx = inputs.purchases(spark, base_dir)
    report, _ = churn_model.compare(churn_model.fit_models(_matrix(tx, TRAIN_CUTOFFS)), _matrix(tx, [TEST_CUTOFF]))
    return report


def best_churn_model_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and compare the classifiers, save the calibrated winner, and score today's customers with the saved model.

    The comparison is written beside the model.
    """
    tx = inputs.purchases(spark, base_dir)
    train, out = _matrix(tx, TRAIN_CUTOFFS), output_root(spark)
    report, best = churn_model.compare(churn_model.fit_models(train), _matrix(tx, [TEST_CUTOFF]))
    tables.write_table(report, f"{out}/model_comparison")
    best.calibrated(train).save(spark, f"{out}/churn_model")
    model = churn_model.ChurnModel.load(spark, f"{out}/churn_model")
    scores = model.probabilities(classification.model_matrix(features.feature_snapshot(tx, OBS)))
    return scores.select(
        "customer_id",
        F.lit(model.name).alias("model"),
        "raw_probability",
        "churn_probability",
        risk_band("churn_probability", RISK_LEVELS).alias("risk_level"),
    )


def churn_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three features that raise each active customer's churn score most."""
    tx = inputs.purchases(spark, base_dir)
    [model] = churn_model.fit_models(_matrix(tx, TRAIN_CUTOFFS), [churn_model.LOGISTIC])
    return churn_model.churn_reasons(model, classification.model_matrix(features.feature_snapshot(tx, OBS)))


def walk_forward_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the model would have done month by month, retrained on what was known."""
    return churn_model.walk_forward(_matrix(inputs.purchases(spark, base_dir), [*TRAIN_CUTOFFS, TEST_CUTOFF]))


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's customers against the training data, feature by feature."""
    tx = inputs.purchases(spark, base_dir)
    return monitoring.feature_drift(_matrix(tx, TRAIN_CUTOFFS), _matrix(tx, [OBS]))


def late_arrival_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far month-end churn scores change once late purchases are known."""
    logit = inputs.params(spark, base_dir)["churn_logit"]
    return monitoring.late_arrival_restatement(inputs.purchases(spark, base_dir), logit, MONTH_ENDS)


# --------------------------------------------------------------------------- BG/NBD and spend


def _bg(spark: SparkSession, base_dir: str) -> BgNbdParams:
    return BgNbdParams.from_dict(inputs.params(spark, base_dir)["bgnbd"])


def _gg(spark: SparkSession, base_dir: str) -> GammaGammaParams:
    return GammaGammaParams.from_dict(inputs.params(spark, base_dir)["gamma_gamma"])


def _summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bgnbd.purchase_summary(inputs.purchases(spark, base_dir), SUMMARY_END)


def _summary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return bgnbd.purchase_summary_rows(inputs.purchases(spark, base_dir), OBS)


def purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _summary(spark, base_dir)


def purchase_summary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _summary_rows(spark, base_dir).drop("days_since_last")


def fit_bgnbd(spark: SparkSession, base_dir: str) -> DataFrame:
    fit = bgnbd.fit_bgnbd(_summary(spark, base_dir))
    return bgnbd.fit_table(spark, fit, ["r", "alpha", "a", "b"])


def p_alive(spark: SparkSession, base_dir: str) -> DataFrame:
    return bgnbd.p_alive_table(_summary_rows(spark, base_dir), _bg(spark, base_dir))


def expected_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return bgnbd.expected_purchases(_summary_rows(spark, base_dir), _bg(spark, base_dir))


def p_alive_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return bgnbd.p_alive_bands(p_alive(spark, base_dir))


def representative_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return bgnbd.representative_customers(_summary(spark, base_dir), seed=42)


def p_alive_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return bgnbd.p_alive_timeline(inputs.purchases(spark, base_dir), _bg(spark, base_dir))


def p_alive_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = inputs.purchases(spark, base_dir)
    snaps = (
        features.training_snapshots(tx, TRAIN_CUTOFFS)
        .select("customer_id", "snapshot_date", "label")
        .withColumn("split", F.lit("train"))
        .unionByName(
            features.feature_snapshot(tx, TEST_CUTOFF)
            .select("customer_id", "snapshot_date", "label")
            .withColumn("split", F.lit("test"))
        )
    )
    return bgnbd.p_alive_validation(snaps, tx, _bg(spark, base_dir))


def spend_independence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return bgnbd.spend_independence_check(_summary(spark, base_dir))


def fit_gamma_gamma(spark: SparkSession, base_dir: str) -> DataFrame:
    return gamma_gamma.fit_table(spark, gamma_gamma.fit_gamma_gamma(_summary(spark, base_dir)))


def expected_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return clv.expected_order_value(_summary(spark, base_dir), _gg(spark, base_dir))


def _clv_bgnbd(spark: SparkSession, base_dir: str) -> DataFrame:
    return clv.clv_bgnbd(_summary_rows(spark, base_dir), _bg(spark, base_dir), _gg(spark, base_dir))


def clv_bgnbd(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clv_bgnbd(spark, base_dir).select("customer_id", "clv_6m", "clv_12m", "clv_24m")


def clv_horizon_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return clv.clv_horizon_summary(_clv_bgnbd(spark, base_dir))


def top_clv_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return clv.top_clv_customers(_clv_bgnbd(spark, base_dir))


def value_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 60-day forecast made at the test cutoff against what customers bought."""
    return monitoring.value_forecast_backtest(
        inputs.purchases(spark, base_dir), TEST_CUTOFF, _bg(spark, base_dir), _gg(spark, base_dir)
    )


# --------------------------------------------------------------------------- survival


def _survival_table(spark: SparkSession, base_dir: str, tx=None, master=None) -> DataFrame:
    tx = tx if tx is not None else inputs.purchases(spark, base_dir)
    master = master if master is not None else inputs.master(spark, base_dir)
    snap = features.feature_snapshot(tx, TEST_CUTOFF)
    return survival.survival_table(snap, master, OBS)


def cox_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return survival.cox_matrix(_survival_table(spark, base_dir))


def survival_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return survival.survival_summary(_survival_table(spark, base_dir))


def cox_full_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return survival.cox_full_history_features(inputs.purchases(spark, base_dir), OBS)


def _fitted_cox(spark: SparkSession, base_dir: str):
    return survival.fit_cox(survival.cox_matrix(_survival_table(spark, base_dir)))


def fit_cox(spark: SparkSession, base_dir: str) -> DataFrame:
    return survival.coefficient_table(spark, _fitted_cox(spark, base_dir))


def hazard_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return survival.hazard_ratios(spark, _fitted_cox(spark, base_dir))


def _pinned_cox(spark: SparkSession, base_dir: str):
    matrix = survival.cox_matrix(_survival_table(spark, base_dir)).cache()
    return survival.pinned_model(matrix, inputs.params(spark, base_dir).get("cox", {})), matrix


def baseline_hazard(spark: SparkSession, base_dir: str) -> DataFrame:
    model, matrix = _pinned_cox(spark, base_dir)
    return survival.baseline_hazard(matrix, model)


def concordance_index(spark: SparkSession, base_dir: str) -> DataFrame:
    model, matrix = _pinned_cox(spark, base_dir)
    return survival.concordance_index(matrix, model)


def survival_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    model, matrix = _pinned_cox(spark, base_dir)
    return survival.survival_probabilities(matrix, model)


def remaining_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    model, matrix = _pinned_cox(spark, base_dir)
    return survival.remaining_lifetime(matrix, model)


def partial_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    model, matrix = _pinned_cox(spark, base_dir)
    return survival.partial_effects(matrix, model)


def survival_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    model, matrix = _pinned_cox(spark, base_dir)
    return survival.survival_extremes(matrix, model)


def _clv_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = inputs.purchases(spark, base_dir)
    model, matrix = _pinned_cox(spark, base_dir)
    probs = survival.survival_probabilities(matrix, model)
    return clv.clv_survival_notebook(
        probs,
        bgnbd.purchase_summary(tx, SUMMARY_END),
        bgnbd.purchase_summary_rows(tx, OBS),
        _bg(spark, base_dir),
        _gg(spark, base_dir),
    )


def clv_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clv_survival(spark, base_dir)


def _frame(spark: SparkSession, base_dir: str):
    tx = inputs.purchases(spark, base_dir)
    master = inputs.master(spark, base_dir)
    models = pinned_models(spark, base_dir, tx, master)
    return scoring.scoring_frame(tx, master, OBS), models


def clv_survival_empirical(spark: SparkSession, base_dir: str) -> DataFrame:
    frame, models = _frame(spark, base_dir)
    buyers = frame.where(F.col("status") != "no_purchases")
    buyers = buyers.withColumns(
        {"frequency": F.col("r_frequency"), "T": F.col("r_T"), "monetary_value": F.col("r_monetary_value")}
    )
    return buyers.select(
        "customer_id",
        F.lit(12).alias("horizon_months"),
        clv.clv_survival_empirical_value(models.cox, 12, models.gg, prefix="c_").alias("clv_survival"),
    )


def _clv_both(spark: SparkSession, base_dir: str) -> DataFrame:
    bg = _clv_bgnbd(spark, base_dir).select("customer_id", F.col("clv_12m").alias("clv_bgnbd"), "p_alive")
    sv = _clv_survival(spark, base_dir).select("customer_id", F.col("clv_survival_12m").alias("clv_survival"))
    # Stored: quantiles and comparisons read these few columns many times.
    return stored(bg.join(sv, "customer_id", "inner"))


def clv_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return clv.clv_comparison(_clv_both(spark, base_dir))


def clv_by_p_alive(spark: SparkSession, base_dir: str) -> DataFrame:
    return clv.clv_by_p_alive(_clv_both(spark, base_dir))


def cap_at_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    from churnscope.operators import profiling

    return profiling.cap_at_quantile(_clv_both(spark, base_dir), "customer_id", "clv_bgnbd", "clv_survival", 0.95)


# --------------------------------------------------------------------------- scoring


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    frame, models = _frame(spark, base_dir)
    return scoring.batch_scores(frame, models)


def batch_scoring_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every master customer and write the score table."""
    scores = scoring.rounded_scores(_scores(spark, base_dir))
    path = f"{output_root(spark)}/customer_scores"
    tables.write_table(scores, path)
    return spark.read.parquet(path)


def predict_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    frame, models = _frame(spark, base_dir)
    return scoring.predict_churn(frame, models, 60)


def predict_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    frame, models = _frame(spark, base_dir)
    return scoring.predict_survival(frame, models)


def estimate_clv(spark: SparkSession, base_dir: str) -> DataFrame:
    frame, models = _frame(spark, base_dir)
    return scoring.estimate_clv(frame, models, "bgnbd", 12)


def rank_for_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores(spark, base_dir).where(F.col("status") != "no_purchases")
    return retention.rank_for_retention(scores, 100, "high_clv_high_churn")


# --------------------------------------------------------------------------- retention campaign


def _c360(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = inputs.purchases(spark, base_dir)
    models = pinned_models(spark, base_dir, tx)
    return scoring.customer_360(tx, TEST_CUTOFF, models)


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    return _c360(spark, base_dir)


def _campaign(spark: SparkSession, base_dir: str):
    c360 = _c360(spark, base_dir).cache()
    targets = retention.budget_targets(c360, 0.2).cache()
    return c360, targets


def budget_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    _, targets = _campaign(spark, base_dir)
    return targets


def strategy_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    c360, targets = _campaign(spark, base_dir)
    return retention.strategy_evaluation(targets, c360)


def strategy_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    c360, targets = _campaign(spark, base_dir)
    return retention.strategy_overlap(targets, c360, 0.2)


def campaign_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    c360, targets = _campaign(spark, base_dir)
    return retention.campaign_roi(retention.strategy_evaluation(targets, c360))


def best_strategy(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.best_strategy(campaign_roi(spark, base_dir))


def top_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    c360, targets = _campaign(spark, base_dir)
    return retention.top_targets(targets, c360)


def retention_campaign_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets, evaluation, ROI and the best strategy; target lists and ROI are written."""
    c360, targets = _campaign(spark, base_dir)
    roi = retention.with_best(retention.campaign_roi(retention.strategy_evaluation(targets, c360)))
    out = output_root(spark)
    tables.write_table(targets, f"{out}/targets", partition_by=["strategy"])
    tables.write_table(roi, f"{out}/campaign_roi")
    return spark.read.parquet(f"{out}/campaign_roi").select(
        "strategy",
        "n_targets",
        "actual_churn_pct",
        "mean_clv",
        "cost",
        "customers_retained",
        "value_saved",
        "net_benefit",
        "roi_pct",
        "is_best",
    )


def campaign_uplift_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later churn of each strategy's treated and held-out targets; both target lists are written."""
    c360 = _c360(spark, base_dir).cache()
    # Scores that differ by rounding error alone rank by customer id.
    scores = ["churn_probability", "p_alive", "clv_bgnbd_12m", "churn_risk_60d"]
    targets = retention.budget_targets(c360.withColumns({c: significant(c) for c in scores}), 0.2)
    path = f"{output_root(spark)}/campaign_targets"
    tables.write_table(retention.campaign_groups(targets), path, partition_by=["strategy", "group"])
    return retention.campaign_uplift(spark.read.parquet(path), c360)
