"""Purchase behaviour and the rule-based churn definition.

Customer statistics are one ``groupBy(customer_id)`` each; partial
aggregation folds a hot customer (a shared walk-in account) on the map side.
Per-customer windows run over one row per customer and *day*, so a hot
customer contributes at most one row per calendar day to its window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import days_between, pct, safe_div
from churnscope.operators.ranking import attach_scalars, exact_quantiles

INACTIVITY_WINDOWS = (30, 45, 60, 90)

# True-lifetime groups, right-closed: (lower, upper, label).
LIFETIME_GROUPS = (
    (0, 30, "0-30"),
    (30, 60, "31-60"),
    (60, 90, "61-90"),
    (90, 150, "91-150"),
    (150, 250, "151-250"),
    (250, 365, "251-365"),
)


def daily_counts(tx: DataFrame) -> DataFrame:
    """One row per customer and purchase day with the number of purchase lines."""
    return tx.groupBy("customer_id", "transaction_date").agg(F.count(F.lit(1)).alias("cnt"))


#: Gaps of one customer and day that a task writes at once.
GAPS_TOGETHER = 10_000


def _daily_gaps(tx: DataFrame) -> DataFrame:
    """Per customer and day: ``gap`` to the previous purchase day, if any, and ``repeats``, the gaps of 0."""
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    gap = F.datediff("transaction_date", F.lag("transaction_date").over(w))
    return daily_counts(tx).select("customer_id", "transaction_date", gap.alias("gap"), (F.col("cnt") - 1).alias("repeats"))


def purchase_intervals(tx: DataFrame) -> DataFrame:
    """Days between consecutive purchase lines of each customer.

    The first line gives no row; further lines on the same day give 0.  Days with very many
    lines are written by several tasks.
    """
    days = _daily_gaps(tx).withColumn("_rows", F.col("repeats") + F.col("gap").isNotNull().cast("int")).where("_rows > 0")
    last_part = F.floor((F.col("_rows") - 1) / GAPS_TOGETHER)
    parts = days.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last_part)).alias("_part"))
    first = F.col("_part") * GAPS_TOGETHER
    row = F.explode(F.sequence(first, F.least(first + GAPS_TOGETHER, F.col("_rows")) - 1))
    return parts.repartition("customer_id", "transaction_date", "_part").select(
        "customer_id", "transaction_date", "gap", row.alias("_row")
    ).select("customer_id", "transaction_date", F.when(F.col("_row") == 0, F.coalesce("gap", F.lit(0))).otherwise(0).alias("gap"))


def interval_counts(tx: DataFrame) -> DataFrame:
    """How often each gap occurs in :func:`purchase_intervals`, as ``gap`` and ``rows``, without writing the gaps."""
    pairs = F.array(
        F.struct(F.col("gap"), F.lit(1).cast("long").alias("rows")), F.struct(F.lit(0).alias("gap"), F.col("repeats").alias("rows"))
    )
    found = _daily_gaps(tx).select(F.explode(pairs).alias("x")).where("x.gap IS NOT NULL AND x.rows > 0")
    return found.groupBy("x.gap").agg(F.sum("x.rows").alias("rows"))


def interval_summary(counts: DataFrame) -> DataFrame:
    """count, mean, median, sample std and percentiles 25..99 of all gaps, from how often each occurs."""
    probs = (0.5, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
    totals = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("count"), (F.sum(F.col("gap") * F.col("rows")) / F.sum("rows")).alias("mean"))
    apart = F.col("rows") * F.pow(F.col("gap") - F.col("mean"), 2)
    spread = attach_scalars(counts, totals).agg(F.sqrt(F.try_divide(F.sum(apart), F.first("count") - 1)).alias("std"))
    basic = attach_scalars(totals, spread).withColumn("_k", F.lit(1))
    qs = exact_quantiles(counts.withColumn("_k", F.lit(1)), ["_k"], "gap", probs, discrete=True, weight="rows")
    return basic.join(qs, "_k", "left").select(
        F.col("count").cast("bigint").alias("count"),
        "mean",
        F.col("q0").alias("median"),
        "std",
        F.col("q1").alias("p25"),
        F.col("q2").alias("p50"),
        F.col("q3").alias("p75"),
        F.col("q4").alias("p90"),
        F.col("q5").alias("p95"),
        F.col("q6").alias("p99"),
    )


def customer_tx_stats(tx: DataFrame, obs: dt.date) -> DataFrame:
    """Whole-history statistics per buyer from purchases dated on or before ``obs``."""
    o = F.lit(obs)
    return (
        tx.where(F.col("transaction_date") <= o)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.sum("amount").alias("total"),
            F.avg("amount").alias("mean"),
            F.stddev_samp("amount").alias("std"),
        )
        .select(
            "customer_id",
            "n_purchases",
            "first_date",
            "last_date",
            "total",
            "mean",
            "std",
            days_between("last_date", "first_date").alias("span_days"),
            days_between(o, "last_date").alias("recency"),
        )
    )


def customer_activity(tx: DataFrame, master: DataFrame, obs: dt.date) -> DataFrame:
    """Per-buyer activity left-joined to the customer master."""
    o = F.lit(obs)
    buyers = (
        tx.where(F.col("transaction_date") <= o)
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_transaction_date"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
        )
    )
    joined = buyers.join(master.select("customer_id", "signup_date", "true_lifetime_days"), "customer_id", "left")
    return joined.select(
        "customer_id",
        "signup_date",
        "true_lifetime_days",
        "last_transaction_date",
        days_between(o, "last_transaction_date").alias("recency"),
        "frequency",
        "total_amount",
        "avg_amount",
        days_between("last_transaction_date", "signup_date").alias("days_active"),
    )


def labeled_customers(tx: DataFrame, master: DataFrame, obs: dt.date, window: int = 30) -> DataFrame:
    """The labelled customer export: activity plus ``churn`` = recency > window."""
    act = customer_activity(tx, master, obs)
    return act.select(
        "customer_id",
        "signup_date",
        "last_transaction_date",
        "recency",
        "frequency",
        "total_amount",
        "avg_amount",
        "true_lifetime_days",
        "days_active",
        (F.col("recency") > window).cast("int").alias("churn"),
    )


def inactivity_labels(stats: DataFrame, windows: Sequence[int] = INACTIVITY_WINDOWS) -> DataFrame:
    """``churn_{w}d`` = 1 when recency is strictly greater than ``w``."""
    return stats.select(
        "customer_id",
        "recency",
        *[(F.col("recency") > w).cast("int").alias(f"churn_{w}d") for w in windows],
    )


def churn_rate_by_window(labels: DataFrame, windows: Sequence[int] = INACTIVITY_WINDOWS) -> DataFrame:
    agg = labels.agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"churn_{w}d").alias(f"c{w}") for w in windows]
    )
    return agg.select(
        "_n",
        F.explode(F.array(*[F.struct(F.lit(w).alias("w"), F.col(f"c{w}").alias("c")) for w in windows])).alias("x"),
    ).select(
        F.col("x.w").cast("int").alias("window_days"),
        F.coalesce("x.c", F.lit(0)).cast("bigint").alias("churned"),
        (F.col("_n") - F.coalesce("x.c", F.lit(0))).cast("bigint").alias("active"),
        pct("x.c", "_n").alias("churn_pct"),
    )


def true_churn_status(master: DataFrame, obs: dt.date) -> DataFrame:
    """Known churn: signup + true lifetime strictly before ``obs``."""
    end = F.when(
        F.col("signup_date").isNotNull() & F.col("true_lifetime_days").isNotNull(),
        F.date_add("signup_date", F.col("true_lifetime_days")),
    )
    return master.select(
        "customer_id",
        end.alias("end_date"),
        F.when(end.isNotNull(), (end < F.lit(obs)).cast("int")).alias("true_churn"),
    )


def churn_window_validation(
    labels: DataFrame, truth: DataFrame, windows: Sequence[int] = INACTIVITY_WINDOWS
) -> DataFrame:
    """Each inactivity window scored as a churn rule against known churn (in %)."""
    j = labels.join(truth.where(F.col("true_churn").isNotNull()), "customer_id", "inner")
    aggs = []
    for w in windows:
        p, a = F.col(f"churn_{w}d"), F.col("true_churn")
        aggs += [
            F.count_if((p == 1) & (a == 1)).alias(f"tp{w}"),
            F.count_if((p == 0) & (a == 0)).alias(f"tn{w}"),
            F.count_if((p == 1) & (a == 0)).alias(f"fp{w}"),
            F.count_if((p == 0) & (a == 1)).alias(f"fn{w}"),
        ]
    agg = j.agg(*aggs)
    rows = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(w).alias("window_days"),
                        F.col(f"tp{w}").alias("tp"),
                        F.col(f"tn{w}").alias("tn"),
                        F.col(f"fp{w}").alias("fp"),
                        F.col(f"fn{w}").alias("fn"),
                    )
                    for w in windows
                ]
            )
        ).alias("x")
    ).select("x.*")
    zero = F.lit(0.0)
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    rows = rows.select(
        F.col("window_days").cast("int").alias("window_days"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "tn", "fp", "fn")],
        F.coalesce(pct(F.col("tp") + F.col("tn"), n), zero).alias("accuracy"),
        F.coalesce(pct("tp", F.col("tp") + F.col("fp")), zero).alias("precision"),
        F.coalesce(pct("tp", F.col("tp") + F.col("fn")), zero).alias("recall"),
    )
    return rows.withColumn(
        "f1",
        F.coalesce(
            safe_div(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            zero,
        ),
    )


def lifetime_group(col: str = "true_lifetime_days"):
    c = F.col(col)
    expr = None
    for lo, hi, label in LIFETIME_GROUPS:
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def lifetime_group_profile(activity: DataFrame) -> DataFrame:
    grouped = activity.withColumn("lifetime_group", lifetime_group()).where(F.col("lifetime_group").isNotNull())
    basic = grouped.groupBy("lifetime_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("total_amount").alias("mean_total_amount"),
        (F.lit(100.0) * F.avg((F.col("recency") > 30).cast("double"))).alias("pct_recency_over_30"),
    )
    med = exact_quantiles(grouped, ["lifetime_group"], "recency", [0.5], discrete=True)
    return basic.join(med, "lifetime_group", "left").select(
        "lifetime_group",
        F.col("customers").cast("bigint").alias("customers"),
        "mean_recency",
        F.col("q0").alias("median_recency"),
        "mean_frequency",
        "mean_total_amount",
        "pct_recency_over_30",
    )


CHURN_COMPARISON_METRICS = (
    "recency",
    "frequency",
    "total_amount",
    "avg_amount",
    "true_lifetime_days",
    "days_active",
)


def churned_vs_active(labeled: DataFrame, metrics: Sequence[str] = CHURN_COMPARISON_METRICS) -> DataFrame:
    """Mean and exact median of each metric for active (0) and churned (1) buyers."""
    stacked = labeled.select(
        "churn",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("x"),
    ).select("churn", "x.metric", "x.value")
    means = stacked.groupBy("metric", "churn").agg(F.avg("value").alias("mean"))
    meds = exact_quantiles(stacked, ["metric", "churn"], "value", [0.5])
    both = means.join(meds, ["metric", "churn"], "left")
    wide = both.groupBy("metric").agg(
        F.max(F.when(F.col("churn") == 0, F.col("mean"))).alias("active_mean"),
        F.max(F.when(F.col("churn") == 0, F.col("q0"))).alias("active_median"),
        F.max(F.when(F.col("churn") == 1, F.col("mean"))).alias("churned_mean"),
        F.max(F.when(F.col("churn") == 1, F.col("q0"))).alias("churned_median"),
    )
    names = labeled.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    return names.join(wide, "metric", "left")
