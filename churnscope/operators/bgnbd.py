"""Repeat-purchase summaries and the BG/NBD model.

Two summaries exist: the training one (repeat *days*, end date inclusive,
mean spend of repeat days) and the service one (repeat *rows* before the
observation date).  The model fit collapses customers to weighted
``(x, t_x, T)`` rows; each step of the optimiser is one aggregation.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import bgnbd as formulas
from churnscope.functions.bgnbd import BgNbdParams
from churnscope.functions.columns import p_alive_band, pct, safe_div
from churnscope.functions.optimize import bfgs
from churnscope.functions.partials import bgnbd_terms, sum_partials
from churnscope.operators.ranking import attach_scalars
from churnscope.session import checkpoint, stored


def purchase_summary(tx: DataFrame, end: dt.date) -> DataFrame:
    """Training summary per buyer from purchases on or before ``end``.

    Same-day amounts are summed; ``frequency`` = distinct days - 1,
    ``recency`` = last day - first day, ``T`` = end - first day and
    ``monetary_value`` = mean daily total over days after the first (0 without
    repeats).  All as doubles.
    """
    return purchase_summary_at(tx, [end]).drop("end_date")


def purchase_summary_at(tx: DataFrame, ends) -> DataFrame:
    """:func:`purchase_summary` at several end dates in one pass, keyed by ``end_date``.

    Each customer's day is tagged with every end date on or after it (a handful
    of parameters), so the log is scanned once.
    """
    ends = sorted(set(ends))
    d = F.col("transaction_date")
    scoped = tx.where(d <= F.lit(max(ends))).select("customer_id", "transaction_date", "amount")
    days = scoped.groupBy("customer_id", "transaction_date").agg(F.sum("amount").alias("day_total"))
    if len(ends) == 1:
        days = days.withColumn("end_date", F.lit(ends[0]))
    else:
        # Tag each day with the end dates it precedes (a projection over the short list of
        # dates, no join), after a customer's days have met: the copies are not shuffled.
        later = F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: d <= e)
        days = days.repartition("customer_id").select("*", F.explode(later).alias("end_date"))
    per = days.groupBy("customer_id", "end_date").agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
        F.sum("day_total").alias("_sum"),
        F.min_by("day_total", "transaction_date").alias("_first_total"),
    )
    repeats = F.col("_days") - 1
    return per.select(
        "customer_id",
        "end_date",
        repeats.cast("double").alias("frequency"),
        F.datediff("_last", "_first").cast("double").alias("recency"),
        F.datediff("end_date", "_first").cast("double").alias("T"),
        F.when(repeats > 0, (F.col("_sum") - F.col("_first_total")) / repeats)
        .otherwise(F.lit(0.0))
        .alias("monetary_value"),
    )


def p_alive_validation(snapshots: DataFrame, tx: DataFrame, params: BgNbdParams) -> DataFrame:
    """P(alive) < 0.5 as a churn prediction, per split, against snapshot labels.

    ``snapshots`` has customer_id, snapshot_date, label and split.  P(alive)
    uses purchases up to the day before each cutoff, so nothing from the label
    window leaks in.
    """
    from churnscope.operators.metrics import roc_auc_value

    snapshots = stored(snapshots.select("customer_id", "snapshot_date", "label", "split"))
    cutoffs = [r["snapshot_date"] for r in snapshots.select("snapshot_date").distinct().collect()]
    ends = [c - dt.timedelta(days=1) for c in cutoffs]
    summ = with_p_alive(purchase_summary_at(tx, ends), params)
    j = snapshots.withColumn("end_date", F.date_sub("snapshot_date", 1)).join(
        summ.select("customer_id", "end_date", "p_alive"), ["customer_id", "end_date"], "left"
    )
    # Counts and ranks of both splits read these three columns.
    j = stored(j.select("split", "label", "p_alive"))
    pred = (F.col("p_alive") < 0.5).cast("int")
    y = F.col("label")
    counts = j.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
        F.count_if((pred == 0) & (y == 0)).alias("tn"),
        F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 1)).alias("fn"),
    )
    splits = [r["split"] for r in counts.select("split").collect()]
    aucs = None
    for sp in sorted(splits):
        part = j.where(F.col("split") == sp).select((F.lit(1.0) - F.col("p_alive")).alias("score"), "label")
        a = roc_auc_value(part).select(F.lit(sp).alias("split"), "roc_auc")
        aucs = a if aucs is None else aucs.unionByName(a)
    out = counts.join(aucs, "split", "left")
    return out.select(
        "split",
        *[F.col(c).cast("bigint") for c in ("n", "tp", "tn", "fp", "fn")],
        safe_div(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
        "roc_auc",
    )


def purchase_summary_rows(tx: DataFrame, obs: dt.date) -> DataFrame:
    """Service summary per buyer from purchases dated before ``obs``.

    ``frequency`` = rows - 1, ``recency`` = last - first, ``T`` = obs - first,
    ``monetary_value`` = mean amount, plus totals and ``days_since_last``.
    """
    o = F.lit(obs)
    per = (
        tx.where(F.col("transaction_date") < o)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.min("transaction_date").alias("_first"),
            F.max("transaction_date").alias("_last"),
            F.avg("amount").alias("monetary_value"),
            F.sum("amount").alias("total_spent"),
        )
    )
    return per.select(
        "customer_id",
        (F.col("transaction_count") - 1).cast("double").alias("frequency"),
        F.datediff("_last", "_first").cast("double").alias("recency"),
        F.datediff(o, "_first").cast("double").alias("T"),
        "monetary_value",
        "total_spent",
        "transaction_count",
        F.datediff(o, "_last").alias("days_since_last"),
    )


def with_p_alive(summary: DataFrame, params: BgNbdParams) -> DataFrame:
    return summary.withColumn(
        "p_alive", formulas.p_alive(params, F.col("frequency"), F.col("recency"), F.col("T"))
    )


def expected_purchase_grid(
    summary: DataFrame, params: BgNbdParams, times: list[float], out_col: str = "_g"
) -> DataFrame:
    """Attach ``out_col``: G(x, T, t) for every t in ``times`` (expected purchases / P(alive))."""
    udf = formulas.expected_purchases_grid_udf(params, times)
    return summary.withColumn(out_col, udf(F.col("frequency").cast("double"), F.col("T").cast("double")))


def p_alive_table(summary: DataFrame, params: BgNbdParams) -> DataFrame:
    return with_p_alive(summary, params).select("customer_id", "frequency", "recency", "T", "p_alive")


def expected_purchases(summary: DataFrame, params: BgNbdParams, horizons=(30, 60, 90)) -> DataFrame:
    g = expected_purchase_grid(with_p_alive(summary, params), params, [float(h) for h in horizons])
    return g.select(
        "customer_id",
        *[(F.col("p_alive") * F.col("_g")[i]).alias(f"expected_{h}d") for i, h in enumerate(horizons)],
    )


def p_alive_bands(p_alive: DataFrame) -> DataFrame:
    spark = p_alive.sparkSession
    bands = spark.createDataFrame(
        [(b, i) for i, b in enumerate(["Critical", "High", "Medium", "Low"])], "band string, _o int"
    )
    counts = p_alive.groupBy(p_alive_band("p_alive").alias("band")).agg(F.count(F.lit(1)).alias("customers"))
    total = p_alive.agg(F.count(F.lit(1)).alias("_n"))
    out = attach_scalars(bands.join(counts, "band", "left"), total)
    return out.select(
        "band",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        pct(F.coalesce("customers", F.lit(0)), "_n").alias("pct"),
    )


def representative_customers(summary: DataFrame, seed: int = 42) -> DataFrame:
    """One frequent (15..30 repeats) and one occasional (2..5) buyer, picked by seed.

    The pick is the smallest ``md5(seed, id)`` among qualifying buyers, so the
    same seed gives the same pick.  Fallbacks: the most frequent buyer, and the
    least frequent repeat buyer (ties by smallest id).
    """
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("customer_id")))
    x = F.col("frequency")
    agg = summary.agg(
        F.min_by("customer_id", F.when((x >= 15) & (x <= 30), F.struct(h, F.col("customer_id")))).alias("f1"),
        F.min_by("customer_id", F.struct(-x, F.col("customer_id"))).alias("f2"),
        F.min_by("customer_id", F.when((x >= 2) & (x <= 5), F.struct(h, F.col("customer_id")))).alias("o1"),
        F.min_by("customer_id", F.when(x > 0, F.struct(x, F.col("customer_id")))).alias("o2"),
    )
    picks = agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("frequent").alias("role"), F.coalesce("f1", "f2").alias("customer_id")),
                F.struct(F.lit("occasional").alias("role"), F.coalesce("o1", "o2").alias("customer_id")),
            )
        ).alias("p")
    ).select("p.role", "p.customer_id").where(F.col("customer_id").isNotNull())
    return picks.join(summary.select("customer_id", "frequency"), "customer_id", "left").select(
        "role", "customer_id", "frequency"
    )


def p_alive_timeline(tx: DataFrame, params: BgNbdParams, future_days: int = 60) -> DataFrame:
    """Daily P(alive) of every buyer from the first purchase to the last data day + ``future_days``.

    Running totals over each customer's purchase days give x and t_x, which hold until the
    next purchase day; each row is then repeated for the days that it covers.  Only purchase
    days are shuffled and sorted, not the daily rows.
    """
    days = tx.groupBy("customer_id", "transaction_date").agg(F.count(F.lit(1)).alias("cnt"))
    end = days.agg(F.date_add(F.max("transaction_date"), future_days).alias("_end"))
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    runs = days.select(
        "customer_id",
        F.col("transaction_date").alias("_lastbuy"),
        F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_rows"),
        F.first("transaction_date").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_first"),
        F.date_sub(F.lead("transaction_date").over(w), 1).alias("_until"),
    )
    g = attach_scalars(runs, end).select(
        "customer_id", "_rows", "_lastbuy", "_first", F.explode(F.sequence("_lastbuy", F.coalesce("_until", "_end"))).alias("day")
    )
    x = (F.col("_rows") - 1).cast("bigint")
    t_x = F.datediff("_lastbuy", "_first")
    T = F.datediff("day", "_first")
    pa = formulas.p_alive(params, x.cast("double"), t_x.cast("double"), T.cast("double"))
    return g.select(
        "customer_id",
        "day",
        x.alias("x"),
        t_x.alias("t_x"),
        T.alias("T"),
        F.when((T == 0) | (x == 0), F.lit(1.0)).otherwise(pa).alias("p_alive"),
    )


def spend_independence_check(summary: DataFrame) -> DataFrame:
    from churnscope.operators.profiling import guarded_corr

    rep = (F.col("frequency") > 0) & (F.col("monetary_value") > 0)
    agg = summary.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(rep).alias("repeat_buyers"),
        guarded_corr(F.when(rep, F.col("frequency")), F.when(rep, F.col("monetary_value"))).alias("corr"),
    )
    return agg.select(
        F.col("buyers").cast("bigint"),
        F.col("repeat_buyers").cast("bigint"),
        safe_div("repeat_buyers", "buyers").alias("repeat_share"),
        "corr",
        F.coalesce(F.abs("corr") < 0.3, F.lit(False)).alias("passes"),
    )


# --------------------------------------------------------------------------- fit


def fit_bgnbd(summary: DataFrame, penalizer: float = 0.01, max_iter: int = 300) -> dict:
    """Penalised maximum likelihood for (r, alpha, a, b) on a training summary.

    Times are divided by max(T) before fitting and alpha is scaled back.  The
    gamma-function terms depend on integer x only and reduce to sums over the
    tail counts ``#{x > i}``; the remaining term is aggregated by Spark over
    customers collapsed to weighted ``(x, t_x, T)`` rows on every step.
    """
    collapsed = summary.groupBy("frequency", "recency", "T").agg(F.count(F.lit(1)).alias("w"))
    collapsed = checkpoint(collapsed)
    stats = collapsed.agg(F.sum("w").alias("n"), F.max("T").alias("tmax"), F.max("frequency").alias("xmax")).collect()[0]
    n = float(stats["n"])
    scale = float(stats["tmax"]) or 1.0
    xcounts = collapsed.groupBy("frequency").agg(F.sum("w").alias("w")).collect()
    xmax = int(stats["xmax"])
    counts = np.zeros(xmax + 1)
    for row in xcounts:
        counts[int(row["frequency"])] += float(row["w"])
    tail = counts[::-1].cumsum()[::-1]  # tail[i] = #{x >= i}
    above = tail[1:] if xmax >= 1 else np.zeros(0)  # above[i] = #{x > i}
    idx = np.arange(len(above), dtype=float)
    data = collapsed.select(
        F.col("frequency").alias("x"),
        (F.col("recency") / scale).alias("tx"),
        (F.col("T") / scale).alias("T"),
        "w",
    )
    data = checkpoint(data)

    def objective(theta: np.ndarray) -> tuple[float, np.ndarray]:
        r, al, a, b = np.exp(theta)
        # Gamma terms: sum_i above_i [ln(r+i) + ln(b+i) - ln(a+b+i)] + n r ln(alpha)
        ga = float(above @ (np.log(r + idx) + np.log(b + idx) - np.log(a + b + idx))) + n * r * math.log(al)
        d_r = float(above @ (1.0 / (r + idx))) + n * math.log(al)
        d_al = n * r / al
        d_a = -float(above @ (1.0 / (a + b + idx)))
        d_b = float(above @ (1.0 / (b + idx) - 1.0 / (a + b + idx)))
        row = dict(zip(("ll", "dr", "dal", "da", "db"), sum_partials(data, bgnbd_terms(r, al, a, b), 5)))
        ll = ga + row["ll"]
        grad_nat = np.array([d_r + row["dr"], d_al + row["dal"], d_a + row["da"], d_b + row["db"]])
        params = np.array([r, al, a, b])
        f = -ll / n + penalizer * float(params @ params)
        g_nat = -grad_nat / n + 2 * penalizer * params
        return f, g_nat * params  # chain rule for log-parameters

    res = bfgs(objective, np.log(np.array([1.0, 1.0, 1.0, 1.0])), gtol=1e-8, max_iter=max_iter)
    r, al, a, b = np.exp(res.x)
    return {
        "r": float(r),
        "alpha": float(al * scale),
        "a": float(a),
        "b": float(b),
        "objective": res.fun,
        "converged": bool(res.converged),
        "iterations": res.iterations,
    }


def fit_table(spark, fit: dict, names: list[str]) -> DataFrame:
    rows = [(n, float(fit[n]), float(fit["objective"]), bool(fit["converged"])) for n in names]
    return spark.createDataFrame(rows, "param string, value double, objective double, converged boolean")
