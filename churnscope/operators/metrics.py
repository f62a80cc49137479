"""Evaluation of churn scores: ROC, precision-recall, Brier, confusion and calibration.

Curves are built from counts per distinct score, so tied scores form one
point, and the cumulative counts come from distributed running totals rather
than a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import RISK_SEGMENTS, risk_band, safe_div
from churnscope.operators.ranking import attach_scalars, running_totals


def _score_counts(scored: DataFrame, score: str, label: str) -> tuple[DataFrame, DataFrame]:
    # Scores equal to 11 significant digits are one point: smaller differences are
    # floating-point noise of the score formula, not a ranking.
    digits = F.when(F.col(score).isNotNull(), F.format_string("%.10e", F.col(score).cast("double")))
    counts = scored.groupBy(digits.cast("double").alias("threshold")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"),
    )
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # Descending score order; running totals give counts with score >= s.
    ranked = running_totals(counts, [], [F.col("threshold").desc()], ["pos", "neg"])
    return attach_scalars(ranked, totals), totals


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """FPR and TPR per distinct score, and the trapezoid area from (0, 0)."""
    r, _ = _score_counts(scored, score, label)
    tp, fp = F.col("_cum_pos"), F.col("_cum_neg")
    r = r.withColumn("tpr", safe_div(tp, "P")).withColumn("fpr", safe_div(fp, "N"))
    # Trapezoid from the previous point (cum - current) to this one.
    r = r.withColumn(
        "_area",
        safe_div(F.col("neg"), "N") * (safe_div(tp, "P") + safe_div(tp - F.col("pos"), "P")) / 2.0,
    )
    auc = r.agg(F.sum("_area").alias("roc_auc"))
    return attach_scalars(r, auc).select(
        "threshold",
        "fpr",
        "tpr",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("roc_auc")).alias("roc_auc"),
    ).withColumn("fpr", F.when(F.col("roc_auc").isNotNull(), F.col("fpr"))).withColumn(
        "tpr", F.when(F.col("roc_auc").isNotNull(), F.col("tpr"))
    )


def pr_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall per distinct score, and average precision (not a trapezoid)."""
    r, _ = _score_counts(scored, score, label)
    tp, fp = F.col("_cum_pos"), F.col("_cum_neg")
    r = r.withColumn("precision", safe_div(tp, tp + fp)).withColumn("recall", safe_div(tp, "P"))
    r = r.withColumn("_ap", safe_div("pos", "P") * F.col("precision"))
    ap = r.agg(F.sum("_ap").alias("average_precision"))
    return attach_scalars(r, ap).select(
        "threshold",
        "precision",
        "recall",
        F.when(F.col("P") > 0, F.col("average_precision")).alias("average_precision"),
    )


def roc_auc_value(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: ROC-AUC and average precision."""
    r, _ = _score_counts(scored, score, label)
    tp = F.col("_cum_pos")
    fp = F.col("_cum_neg")
    agg = r.agg(
        F.sum(safe_div("neg", "N") * (safe_div(tp, "P") + safe_div(tp - F.col("pos"), "P")) / 2.0).alias("roc_auc"),
        F.sum(safe_div("pos", "P") * safe_div(tp, tp + fp)).alias("average_precision"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return agg.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("roc_auc")).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("average_precision")).alias("average_precision"),
    )


def brier_score(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"),
    )


def confusion_matrix(scored: DataFrame, score: str = "score", label: str = "label", threshold: float = 0.5) -> DataFrame:
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = scored.groupBy(
        F.col(label).cast("int").alias("actual"), (F.col(score) > threshold).cast("int").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("count"))
    total = scored.agg(F.count(F.lit(1)).alias("_n"))
    out = attach_scalars(cells.join(counts, ["actual", "predicted"], "left"), total)
    return out.select(
        "actual",
        "predicted",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.lit(100.0) * safe_div(F.coalesce("count", F.lit(0)), "_n")).alias("pct"),
    )


def classification_report(scored: DataFrame, score: str = "score", label: str = "label", threshold: float = 0.5) -> DataFrame:
    y = F.col(label).cast("int")
    p = (F.col(score) > threshold).cast("int")
    agg = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    z = F.lit(0.0)

    def f1(pr, rc):
        return F.coalesce(safe_div(F.lit(2.0) * pr * rc, pr + rc), z)

    agg = agg.select(
        "*",
        (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("n"),
        F.coalesce(safe_div("tn", F.col("tn") + F.col("fn")), z).alias("p0"),
        F.coalesce(safe_div("tn", F.col("tn") + F.col("fp")), z).alias("r0"),
        F.coalesce(safe_div("tp", F.col("tp") + F.col("fp")), z).alias("p1"),
        F.coalesce(safe_div("tp", F.col("tp") + F.col("fn")), z).alias("r1"),
    )
    agg = agg.select(
        "*",
        f1(F.col("p0"), F.col("r0")).alias("f0"),
        f1(F.col("p1"), F.col("r1")).alias("f1_"),
        (F.col("tn") + F.col("fp")).alias("s0"),
        (F.col("tp") + F.col("fn")).alias("s1"),
        F.coalesce(safe_div(F.col("tp") + F.col("tn"), "n"), z).alias("accuracy"),
    )

    def wavg(a, b):
        return F.coalesce(safe_div(a * F.col("s0") + b * F.col("s1"), "n"), z)

    def row(name, pr, rc, f, sup):
        return F.struct(
            F.lit(name).alias("row_label"),
            pr.cast("double").alias("precision"),
            rc.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            sup.cast("bigint").alias("support"),
        )

    c = F.col
    rows = F.array(
        row("Retained", c("p0"), c("r0"), c("f0"), c("s0")),
        row("Churned", c("p1"), c("r1"), c("f1_"), c("s1")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1_")) / 2, c("n")),
        row("weighted avg", wavg(c("p0"), c("p1")), wavg(c("r0"), c("r1")), wavg(c("f0"), c("f1_")), c("n")),
    )
    return agg.select(F.explode(rows).alias("x"), "accuracy").select(
        "x.row_label", "x.precision", "x.recall", "x.f1", F.col("x.support").cast("bigint").alias("support"), "accuracy"
    )


def reliability_curve(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 10) -> DataFrame:
    """Mean prediction and positive rate per right-closed bin; bin 1 is [0, 1/bins]."""
    s = F.col(score)
    b = F.lit(1)
    for i in range(1, bins):
        b = b + (s > F.lit(i / bins)).cast("int")
    return (
        scored.where(s.isNotNull())
        .groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg(s).alias("mean_predicted"),
            F.avg(F.col(label).cast("double")).alias("fraction_positive"),
        )
        .select(F.col("bin").cast("int"), F.col("count").cast("bigint"), "mean_predicted", "fraction_positive")
    )


def risk_band_summary(scored: DataFrame, score: str = "score") -> DataFrame:
    spark = scored.sparkSession
    order = spark.createDataFrame([(n, i) for i, n in enumerate(RISK_SEGMENTS)], "risk_segment string, _o int")
    agg = scored.groupBy(risk_band(score).alias("risk_segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("label").cast("double")).alias("actual_churn_rate"),
        F.avg(score).alias("mean_probability"),
        F.avg("total_spent").alias("mean_total_spent"),
        F.avg("monetary").alias("mean_monetary"),
    )
    return order.join(agg, "risk_segment", "inner").select(
        "risk_segment",
        F.col("customers").cast("bigint"),
        "actual_churn_rate",
        "mean_probability",
        "mean_total_spent",
        "mean_monetary",
    )


def churn_risk_bands(scored: DataFrame, prob: str = "churn_probability") -> DataFrame:
    from churnscope.functions.columns import RISK_LEVELS

    return scored.select(
        "customer_id",
        prob,
        risk_band(prob).alias("risk_segment"),
        risk_band(prob, RISK_LEVELS).alias("risk_level"),
    )
