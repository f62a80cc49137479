"""Service-facing jobs: request validation, bulk answers, training runs and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.bgnbd import BgNbdParams, GammaGammaParams
from churnscope.functions.columns import RISK_LEVELS, risk_band, round_half_up
from churnscope.operators import (
    bgnbd,
    churn,
    churn_model,
    classification,
    clv,
    features,
    gamma_gamma,
    profiling,
    requests,
    retention,
    scoring,
    survival,
)
from churnscope.operators.features import COX_COVARIATES, TEST_CUTOFF, TRAIN_CUTOFFS
from churnscope.plans import bundle, inputs
from churnscope.plans.inputs import OBS, OBS_EXPLORE, SUMMARY_END
from churnscope.plans.model_jobs import pinned_models
from churnscope.session import output_root
from churnscope.sources import tables
from churnscope.sources.exports import write_and_verify_csv

# --------------------------------------------------------------------------- requests


def _validated(spark: SparkSession, base_dir: str, master: DataFrame | None = None) -> DataFrame:
    master = master if master is not None else inputs.master(spark, base_dir)
    return requests.request_validation(inputs.raw(spark, base_dir, "score_requests"), master)


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated requests; rejected ones are also written with their status."""
    validated = _validated(spark, base_dir)
    path = f"{output_root(spark)}/rejected_requests"
    tables.write_table(validated.where(F.col("status") != 200), path)
    return validated


def answer_requests(validated: DataFrame, frame: DataFrame, models: scoring.ScoringModels) -> DataFrame:
    """Answers for every valid single-customer request, computed per distinct parameter set."""
    ok = validated.where(F.col("status") == 200)
    # Ranks and segments needed all customers; values and lifetimes are only for those asked about.
    frame = frame.join(ok.select("customer_id").distinct(), "customer_id", "left_semi")
    scores = scoring.rounded_scores(scoring.batch_scores(frame, models)).drop("status")

    # predict_churn: base probability scaled by each requested horizon.
    wanted_h = ok.where(F.col("endpoint") == "predict_churn").select("customer_id", "horizon_days").distinct()
    base = models.with_churn(frame, "s_").select(
        "customer_id",
        (F.col("status") == "active").alias("_active"),
        F.col("churn_probability").alias("_p"),
    )
    p = F.when(
        F.col("_active"), F.least(F.lit(1.0), F.col("_p") * F.col("horizon_days") / 60.0)
    ).otherwise(F.lit(1.0))
    churn_h = wanted_h.join(base, "customer_id", "inner").select(
        "customer_id",
        "horizon_days",
        round_half_up(p, 4).alias("churn_probability"),
        risk_band(p, RISK_LEVELS).alias("risk_level"),
    )

    surv = scoring.predict_survival(frame, models)

    # estimate_clv: each requested (method, horizon) on the customer's summary.
    wanted_c = ok.where(F.col("endpoint") == "estimate_clv").select("customer_id", "method", "horizon_months").distinct()
    buyers = scoring._summary_cols(frame.where(F.col("status") != "no_purchases"))
    grid = clv.clv_bgnbd(buyers, models.bg, models.gg, horizons=(12,), max_months=clv.MAX_HORIZON_MONTHS)
    req = wanted_c.join(grid, "customer_id", "left")
    months = F.col("horizon_months")
    value = F.when(F.col("method") == "bgnbd", clv.clv_for_horizon(req, months)).otherwise(
        clv.clv_survival_empirical_col(models.cox, months, models.gg, prefix="c_")
    )
    clv_req = req.select(
        "customer_id", "method", "horizon_months", round_half_up(F.coalesce(value, F.lit(0.0)), 2).alias("clv")
    )
    return requests.score_request_batch(validated, scores, churn_h, surv, clv_req)


def score_request_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = inputs.purchases(spark, base_dir)
    master = inputs.master(spark, base_dir)
    models = pinned_models(spark, base_dir, tx, master)
    frame = scoring.scoring_frame(tx, master, OBS)
    return answer_requests(_validated(spark, base_dir, master), frame, models)


def request_time_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known about the customer of each answered request at that moment."""
    answered = _validated(spark, base_dir).where((F.col("status") == 200) & F.col("endpoint").isin(*requests.CUSTOMER_ENDPOINTS))
    arrivals = inputs.raw(spark, base_dir, "score_requests").groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    asked = answered.select("request_id", "customer_id").join(arrivals, "request_id")
    return requests.request_time_scores(asked, inputs.purchases(spark, base_dir), inputs.params(spark, base_dir)["churn_logit"])


def rank_request_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranking requests answered from one ranking per strategy up to the largest top_k."""
    tx = inputs.purchases(spark, base_dir)
    master = inputs.master(spark, base_dir)
    models = pinned_models(spark, base_dir, tx, master)
    validated = _validated(spark, base_dir, master)
    ok = validated.where((F.col("status") == 200) & (F.col("endpoint") == requests.RANK_ENDPOINT))
    wanted = {r["strategy"]: r["k"] for r in ok.groupBy("strategy").agg(F.max("top_k").alias("k")).collect()}
    scores = scoring.batch_scores(scoring.scoring_frame(tx, master, OBS), models).where(
        F.col("status") != "no_purchases"
    ).cache()
    rankings = None
    for strategy, k in sorted(wanted.items()):
        r = retention.rank_for_retention(scores, int(k), strategy).withColumn("strategy", F.lit(strategy))
        rankings = r if rankings is None else rankings.unionByName(r)
    if rankings is None:
        return spark.createDataFrame(
            [], "request_id bigint, rank int, customer_id string, churn_probability double, clv double, priority_score double"
        )
    return requests.rank_request_batch(validated, rankings)


# --------------------------------------------------------------------------- lookups


def customer_lookup(master: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    return tables.customer_lookup(master, requested)


def customer_transactions(valid: DataFrame, requested: DataFrame) -> DataFrame:
    return tables.customer_transactions(valid, requested)


def feature_lookup(snapshot: DataFrame, requested: DataFrame, columns: list[str] = COX_COVARIATES) -> DataFrame:
    """Snapshot features of each distinct requested id; id-only rows for the inactive.

    With the nine Cox covariates (the default) values are cleaned (null, NaN
    and infinities become 0); with all 48 features the row is returned as is.
    """
    from churnscope.functions.columns import finite_or_zero

    ids = requested.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    clean = columns == COX_COVARIATES
    snap = snapshot.select(
        "customer_id",
        F.lit(True).alias("_hit"),
        *[(finite_or_zero(c).cast(snapshot.schema[c].dataType) if clean else F.col(c)).alias(c) for c in columns],
    )
    out = ids.join(snap, "customer_id", "left")
    return out.select("customer_id", F.coalesce("_hit", F.lit(False)).alias("is_active"), *columns)


# --------------------------------------------------------------------------- training


def train_models(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, compare_trees: bool = True
) -> tuple[DataFrame, str, scoring.ScoringModels]:
    """Snapshots, three classifiers, selection, calibration and the three lifetime models.

    The classifier with the highest average precision on the test snapshot is calibrated on
    the training snapshots and saved with BG/NBD, Gamma-Gamma and Cox.  ``compare_trees=False``
    fits the logistic model alone.  Returns the report, the bundle folder and the models.
    """
    tx = inputs.purchases(spark, base_dir)
    master = inputs.master(spark, base_dir)
    train = classification.model_matrix(features.training_snapshots(tx, TRAIN_CUTOFFS)).cache()
    test = classification.model_matrix(features.feature_snapshot(tx, TEST_CUTOFF)).cache()
    fitted = churn_model.fit_models(train) if compare_trees else churn_model.fit_models(train, [churn_model.LOGISTIC])
    compared, best = churn_model.compare(fitted, test)
    best = best.calibrated(train)
    report = [
        ("classifier", r.model, metric, float(r[metric]) if r[metric] is not None else None)
        for r in compared.collect()
        for metric in ("roc_auc", "average_precision", "brier", "is_best")
    ]
    report += [("calibration", best.name, k, v) for k, v in zip("ab", best.calibration, strict=True)]

    summary = bgnbd.purchase_summary(tx, SUMMARY_END).cache()
    bg_fit = bgnbd.fit_bgnbd(summary)
    gg_fit = gamma_gamma.fit_gamma_gamma(summary)
    cox = survival.fit_cox(survival.cox_matrix(survival.survival_table(features.feature_snapshot(tx, TEST_CUTOFF), master, OBS)))
    report += [("bgnbd", "fit", k, float(bg_fit[k])) for k in ("r", "alpha", "a", "b", "objective")]
    report += [("gamma_gamma", "fit", k, float(gg_fit[k])) for k in ("p", "q", "v", "objective")]
    report += [("cox", "fit", c, float(b)) for c, b in zip(cox.covariates, cox.coef)]

    models = scoring.ScoringModels(
        bg=BgNbdParams.from_dict(bg_fit),
        gg=GammaGammaParams(gg_fit["p"], gg_fit["q"], gg_fit["v"]),
        logit={},
        cox=cox,
        churn_model=best,
    )
    path = out_dir or f"{output_root(spark)}/model_bundle"
    bundle.save_bundle(spark, path, models.bg, models.gg, cox, best)
    df = spark.createDataFrame(
        [(a, b, c, None if d is None else float(d)) for a, b, c, d in report],
        "component string, model string, metric string, value double",
    )
    return df, path, models


def churn_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    report, _, _ = train_models(spark, base_dir)
    return report


def model_bundle_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, save, load the bundle in a new session and score the master with it.

    Raises when the loaded models score differently from the in-memory ones.
    """
    from churnscope.sources.exports import table_fingerprint

    _, path, in_memory = train_models(spark, base_dir, compare_trees=False)
    fresh = spark.newSession()
    tx = inputs.purchases(fresh, base_dir)
    master = inputs.master(fresh, base_dir)
    frame = scoring.scoring_frame(tx, master, OBS).cache()
    loaded = bundle.load_bundle(fresh, path)
    scores = scoring.rounded_scores(scoring.batch_scores(frame, loaded)).drop("status")
    expected = scoring.rounded_scores(scoring.batch_scores(frame, in_memory)).drop("status")
    if table_fingerprint(scores) != table_fingerprint(expected):
        raise RuntimeError("scores from the reloaded model bundle differ from the in-memory models")
    return scores


# --------------------------------------------------------------------------- exploration


def exploration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploration run: profiles, gap statistics, churn-window validation,
    lifetime groups and the labelled export, as one long table of figures."""
    tx = inputs.purchases(spark, base_dir)
    master = inputs.master(spark, base_dir)
    gaps = churn.interval_counts(tx)
    labels = churn.inactivity_labels(churn.customer_tx_stats(tx, OBS_EXPLORE))
    activity = churn.customer_activity(tx, master, OBS_EXPLORE)
    labeled = churn.labeled_customers(tx, master, OBS_EXPLORE, 30)
    write_and_verify_csv(labeled, f"{output_root(spark)}/labeled_customers")

    def long(df: DataFrame, section: str, key: str, metrics_: list[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.col(key).cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics_])).alias("x"),
        ).select("section", "item", "x.metric", "x.value")

    parts = [
        long(profiling.null_profile({"purchases": inputs.raw(spark, base_dir, "purchases"), "shoppers": inputs.raw(spark, base_dir, "shoppers")})
             .withColumn("item", F.concat_ws(".", "table_name", "column_name")), "null_profile", "item", ["rows", "nulls", "null_pct"]),
        long(churn.interval_summary(gaps).withColumn("item", F.lit("gap")), "interval_summary", "item",
             ["count", "mean", "median", "std", "p25", "p75", "p90", "p95", "p99"]),
        long(profiling.threshold_coverage([("gap", gaps, "gap", (30, 45, 60, 90))]).withColumn("item", F.concat_ws("<=", "measure", "threshold")),
             "threshold_coverage", "item", ["count", "pct"]),
        long(churn.churn_rate_by_window(labels), "churn_rate_by_window", "window_days", ["churned", "active", "churn_pct"]),
        long(churn.churn_window_validation(labels, churn.true_churn_status(master, OBS_EXPLORE)), "churn_window_validation",
             "window_days", ["accuracy", "precision", "recall", "f1"]),
        long(churn.lifetime_group_profile(activity), "lifetime_group_profile", "lifetime_group",
             ["customers", "mean_recency", "median_recency", "mean_frequency", "mean_total_amount", "pct_recency_over_30"]),
        long(profiling.correlations(activity, [("recency", "true_lifetime_days")]).withColumn("item", F.lit("recency~true_lifetime_days")),
             "correlation", "item", ["n", "corr"]),
        long(profiling.value_distribution(labeled, "churn"), "labeled_export_churn", "value", ["count", "share"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
