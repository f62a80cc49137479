"""Survival analysis of customer lifetime with a Cox proportional hazards model.

The fit aggregates, on every Newton step, the sums of ``w``, ``w z`` and
``w z z'`` per ``(duration, event)``; the result has at most two rows per
distinct duration (a day count), so risk sets are reverse cumulative sums on
the driver and customers are never joined to their risk sets.  Predictions
use the Breslow baseline, which is also one row per distinct duration and is
passed to the plans as literals.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

import datetime as dt
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import (
    MONETARY_AT_LEAST,
    RECENCY_BELOW,
    REPEATS_AT_LEAST,
    finite_or_zero,
    safe_div,
    threshold_score,
)
from churnscope.functions.optimize import normal_two_sided_p
from churnscope.functions.partials import cox_group_sums
from churnscope.operators.features import COX_COVARIATES
from churnscope.operators.ranking import attach_scalars, exact_quantiles
from churnscope.session import checkpoint

# Executors may not have this package installed: ship this module's code with
# the Python functions that Spark runs in tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SURVIVAL_TIMES = (30, 60, 90, 180, 365)


# --------------------------------------------------------------------------- tables


def survival_table(snapshot: DataFrame, master: DataFrame, obs: dt.date) -> DataFrame:
    """Snapshot rows with lifetime T, censoring time, duration and event.

    censor_time = obs - signup; duration = max(1, min(T, censor_time));
    event = T <= censor_time.  Either input missing makes both null.
    """
    j = snapshot.join(
        master.select("customer_id", "signup_date", "true_lifetime_days"), "customer_id", "left"
    )
    T = F.col("true_lifetime_days")
    censor = F.datediff(F.lit(obs), "signup_date")
    known = T.isNotNull() & censor.isNotNull()
    return j.select(
        "*",
        T.alias("T"),
        censor.alias("censor_time"),
        F.when(known, F.greatest(F.lit(1), F.least(T, censor))).alias("duration"),
        F.when(known, (T <= censor).cast("int")).alias("event"),
    )


def cox_matrix(table: DataFrame, covariates: list[str] = COX_COVARIATES) -> DataFrame:
    """Duration, event and covariates as doubles with null, NaN and ±inf set to 0."""
    return table.select(
        "customer_id",
        finite_or_zero("duration").alias("duration"),
        finite_or_zero("event").alias("event"),
        *[finite_or_zero(c).alias(c) for c in covariates],
    )


def survival_summary(table: DataFrame) -> DataFrame:
    e = F.col("event")
    basic = table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(e == 1).alias("events"),
        F.count_if(e == 0).alias("censored"),
        F.avg("duration").alias("duration_mean"),
        F.min("duration").cast("int").alias("duration_min"),
        F.max("duration").cast("int").alias("duration_max"),
        F.avg("T").alias("T_mean"),
        F.avg("censor_time").alias("censor_mean"),
    )
    stacked = table.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("m"), F.col(c).cast("double").alias("v")) for c in ("duration", "T", "censor_time")]
            )
        ).alias("x")
    ).select("x.m", "x.v")
    med = exact_quantiles(stacked, ["m"], "v", [0.5], discrete=True)
    meds = med.agg(
        *[F.max(F.when(F.col("m") == c, F.col("q0"))).alias(f"{c}_median") for c in ("duration", "T", "censor_time")]
    )
    out = attach_scalars(basic, meds)
    return out.select(
        F.col("rows").cast("bigint"),
        F.col("events").cast("bigint"),
        F.col("censored").cast("bigint"),
        safe_div("events", F.col("events") + F.col("censored")).alias("event_rate"),
        "duration_mean",
        F.col("duration_median"),
        "duration_min",
        "duration_max",
        "T_mean",
        F.col("T_median"),
        "censor_mean",
        F.col("censor_time_median").alias("censor_median"),
    )


def cox_full_history_features(tx: DataFrame, obs: dt.date) -> DataFrame:
    """The nine covariates from each buyer's whole history before ``obs``.

    Frequency counts repeat rows, the RFM score uses fixed thresholds and the
    decline flag looks at purchase counts only.
    """
    o = F.lit(obs)
    d = F.datediff(o, "transaction_date")
    per = (
        tx.where(F.col("transaction_date") < o)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("transaction_date").alias("_first"),
            F.max("transaction_date").alias("_last"),
            F.avg("amount").alias("monetary"),
            F.stddev_samp("amount").alias("_std"),
            F.count_if(d <= 30).alias("_recent"),
            F.count_if((d > 30) & (d <= 60)).alias("_previous"),
        )
    )
    recency = F.datediff(o, "_last")
    freq = F.col("_n") - 1
    age = F.datediff(o, "_first")
    score = (
        threshold_score(recency, RECENCY_BELOW, below=True)
        + threshold_score(freq, REPEATS_AT_LEAST, below=False)
        + threshold_score(F.col("monetary"), MONETARY_AT_LEAST, below=False)
    )
    trend = F.col("_recent") - F.col("_previous")
    return per.select(
        "customer_id",
        recency.cast("double").alias("recency"),
        freq.cast("double").alias("frequency"),
        F.col("monetary").cast("double"),
        score.cast("double").alias("RFM_score"),
        (freq / (age + 1)).cast("double").alias("purchase_frequency_rate"),
        F.col("_recent").cast("double").alias("recent_30d_frequency"),
        trend.cast("double").alias("frequency_trend"),
        (trend < 0).cast("double").alias("is_declining"),
        F.try_divide(F.coalesce("_std", F.lit(0.0)), F.col("monetary") + F.lit(1e-6)).alias("cv_spending"),
    )


def lifetime_curve(master: DataFrame, tx: DataFrame, obs: dt.date, inactive_days: int = 60) -> DataFrame:
    """Kaplan-Meier curves of customer lifetime, inferred from purchases and from known lifetimes.

    A customer without purchases in the last ``inactive_days`` before ``obs`` counts as gone
    since the last one; anyone else is still there.  Customers without a known lifetime are
    left out of the second curve only.
    """
    end = F.lit(obs - dt.timedelta(days=inactive_days))
    last = tx.where(F.col("transaction_date") < F.lit(obs)).groupBy("customer_id").agg(F.max("transaction_date").alias("last"))
    rows = master.where(F.col("signup_date") < end).join(last, "customer_id")
    observed, known = F.datediff(end, "signup_date"), F.col("true_lifetime_days")
    left = F.col("last") < end
    bases = F.array(
        F.struct(F.lit("inferred").alias("basis"), F.when(left, F.datediff("last", "signup_date")).otherwise(observed).alias("days"), left.alias("gone")),
        F.struct(F.lit("known").alias("basis"), F.when(known.isNotNull(), F.least(known, observed)).alias("days"), (known <= observed).alias("gone")),
    )
    # One row per basis and duration in days from here on.
    counts = (
        rows.select(F.explode(bases).alias("x"))
        .where("x.days IS NOT NULL")
        .groupBy("x.basis", F.greatest(F.lit(1), "x.days").cast("int").alias("duration"))
        .agg(F.count("*").alias("_n"), F.count_if("x.gone").alias("ended"))
    )
    longer = Window.partitionBy("basis").orderBy(F.desc("duration"))
    shorter = Window.partitionBy("basis").orderBy("duration")
    counts = counts.withColumn("at_risk", F.sum("_n").over(longer))
    stay = F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter)
    return counts.select("basis", "duration", "at_risk", "ended", stay.alias("survival"))


# --------------------------------------------------------------------------- model


@dataclass
class CoxModel:
    """Coefficients on standardised covariates, the scaling and the baseline."""

    covariates: list[str]
    coef: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    baseline_durations: np.ndarray = field(default_factory=lambda: np.zeros(0))
    baseline_cumhaz: np.ndarray = field(default_factory=lambda: np.zeros(0))
    se: np.ndarray | None = None
    converged: bool = True

    def linear_predictor(self, prefix: str = "") -> Column:
        lp = F.lit(0.0)
        for c, b, m, s in zip(self.covariates, self.coef, self.mean, self.scale):
            if b != 0.0:
                lp = lp + F.lit(float(b)) * (finite_or_zero(F.col(prefix + c)) - F.lit(float(m))) / F.lit(float(s))
        return lp

    def risk(self, prefix: str = "") -> Column:
        return F.exp(self.linear_predictor(prefix))

    def cumulative_hazard_at(self, t: float) -> float:
        if len(self.baseline_durations) == 0:
            return 0.0
        return float(np.interp(float(t), self.baseline_durations, self.baseline_cumhaz))


def scaling(matrix: DataFrame, covariates: list[str] = COX_COVARIATES) -> tuple[np.ndarray, np.ndarray]:
    row = matrix.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(covariates)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(covariates)],
    ).collect()[0]
    mean = np.array([float(row[f"m{i}"] or 0.0) for i in range(len(covariates))])
    sd = np.array([float(row[f"s{i}"] or 0.0) for i in range(len(covariates))])
    sd = np.where((sd > 0) & np.isfinite(sd), sd, 1.0)
    return mean, sd


def pinned_model(matrix: DataFrame, coefs: dict[str, float], covariates: list[str] = COX_COVARIATES) -> CoxModel:
    """A Cox model from given coefficients, scaled on ``matrix``, with its baseline."""
    # Scaling and baseline are two passes over the same (customer-level) rows.
    matrix = matrix.persist(StorageLevel.MEMORY_AND_DISK)
    mean, sd = scaling(matrix, covariates)
    model = CoxModel(covariates, np.array([float(coefs.get(c, 0.0)) for c in covariates]), mean, sd)
    attach_baseline(model, matrix)
    return model


def baseline_hazard(matrix: DataFrame, model: CoxModel) -> DataFrame:
    """Breslow baseline: per distinct duration, events, at-risk rows, risk sum and H0."""
    per = matrix.groupBy("duration").agg(
        F.sum("event").alias("_d"), F.count(F.lit(1)).alias("_rows"), F.sum(model.risk()).alias("_w")
    )
    # One row per distinct duration (a day count): a single small window.
    down = Window.orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up = Window.orderBy("duration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = per.withColumn("at_risk", F.sum("_rows").over(down)).withColumn("risk_sum", F.sum("_w").over(down))
    per = per.withColumn("hazard", F.col("_d") / F.col("risk_sum"))
    per = per.withColumn("cumulative_hazard", F.sum("hazard").over(up))
    return per.select(
        F.col("duration").cast("int").alias("duration"),
        F.col("_d").cast("bigint").alias("events"),
        F.col("at_risk").cast("bigint"),
        "risk_sum",
        "hazard",
        "cumulative_hazard",
    )


def attach_baseline(model: CoxModel, matrix: DataFrame) -> CoxModel:
    rows = baseline_hazard(matrix, model).orderBy("duration").collect()
    model.baseline_durations = np.array([float(r["duration"]) for r in rows])
    model.baseline_cumhaz = np.array([float(r["cumulative_hazard"]) for r in rows])
    return model


#: Terms of a tie sum that are added one by one, where the series are not exact.
LAST_TERMS = 32


def tie_sums(at_risk: float, events: float, d: int) -> tuple[float, float, float, float, float, float]:
    """Efron's sums over the ``d`` tied events of one duration, in time and memory that don't grow with ``d``.

    With ``phi_l = at_risk - (l / d) * events`` for l = 0 .. d - 1, the sums of ln(phi), 1 / phi,
    (l / d) / phi, 1 / phi^2, (l / d) / phi^2 and (l / d)^2 / phi^2.  All but the last terms are
    differences of log-gamma and its derivatives at ``a`` and ``b``, from their series for
    large arguments; each difference is formed term by term, so that nothing cancels.
    """
    last = np.arange(max(0, d - LAST_TERMS), d) / d
    phi = at_risk - last * events
    ln, s1, s2 = np.log(phi).sum(), (1 / phi).sum(), (1 / phi**2).sum()
    m = d - len(last)
    if m:
        a = at_risk * d / events
        b = a - m
        fall = math.log1p(-m / a)
        less = lambda k: -math.expm1(k * fall) / b**k  # 1 / b^k - 1 / a^k
        ln += m * math.log(events / d) + m * math.log(b) - m - (a + 0.5) * fall - less(1) / 12 + less(3) / 360 - less(5) / 1260
        s1 += d / events * (-fall - less(1) / 2 + less(2) / 12 - less(4) / 120 + less(6) / 252)
        s2 += (d / events) ** 2 * (less(1) - less(2) / 2 + less(3) / 6 - less(5) / 30 + less(7) / 42)
    c1, c2 = (at_risk * s1 - d) / events, (at_risk * s2 - s1) / events
    return ln, s1, c1, s2, c2, (at_risk * c2 - c1) / events


def fit_cox(
    matrix: DataFrame,
    covariates: list[str] = COX_COVARIATES,
    penalizer: float = 0.01,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> CoxModel:
    """Ridge-penalised Cox regression with Efron ties by Newton's method.

    Maximises sum_t [sum_D b.z - sum_l ln(S_R - (l/d) S_D)] - n (penalizer/2) |b|^2
    on covariates standardised by mean and population std.
    """
    p = len(covariates)
    matrix = matrix.persist(StorageLevel.MEMORY_AND_DISK)
    mean, sd = scaling(matrix, covariates)
    z = [((F.col(c) - F.lit(float(m))) / F.lit(float(s))) for c, m, s in zip(covariates, mean, sd)]
    data = checkpoint(
        matrix.select(F.col("duration"), F.col("event"), *[zc.alias(f"z{i}") for i, zc in enumerate(z)])
    )
    n = data.count()
    if data.where(F.col("event") == 1).isEmpty():
        raise ValueError("no events: a Cox model cannot be fitted")
    pairs = [(i, j) for i in range(p) for j in range(i, p)]

    def stats(beta: np.ndarray):
        return cox_group_sums(data, beta, p)

    def evaluate(beta: np.ndarray):
        rows = stats(beta)
        rows = rows.sort_values("duration", ascending=False).reset_index(drop=True)
        w1 = rows[[f"w{i}" for i in range(p)]].to_numpy()
        w2 = np.zeros((len(rows), p, p))
        for i, j in pairs:
            w2[:, i, j] = rows[f"ww{i}_{j}"].to_numpy()
            w2[:, j, i] = w2[:, i, j]
        durations = rows["duration"].to_numpy()
        ll = 0.0
        grad = np.zeros(p)
        hess = np.zeros((p, p))
        # Risk-set sums over duration >= t: cumulative over descending durations.
        r0 = r1 = r2 = None
        acc0, acc1, acc2 = 0.0, np.zeros(p), np.zeros((p, p))
        udur = np.unique(durations)[::-1]
        by_dur = {}
        for idx, dur in enumerate(durations):
            by_dur.setdefault(dur, []).append(idx)
        for t in udur:
            ids = by_dur[t]
            for idx in ids:
                acc0 += rows.at[idx, "w"]
                acc1 = acc1 + w1[idx]
                acc2 = acc2 + w2[idx]
            ev = [idx for idx in ids if rows.at[idx, "event"] == 1]
            if not ev or t <= 0:
                continue
            idx = ev[0]
            d = int(rows.at[idx, "n"])
            d0 = rows.at[idx, "w"]
            d1 = w1[idx]
            d2 = w2[idx]
            zsum = rows.loc[idx, [f"s{i}" for i in range(p)]].to_numpy(dtype=float)
            r0, r1, r2 = acc0, acc1, acc2
            ln, s1, sc1, s2, sc2, scc2 = tie_sums(r0, d0, d)
            ll += float(beta @ zsum) - ln
            grad += zsum - (r1 * s1 - d1 * sc1)
            outer = np.outer(r1, r1) * s2 - (np.outer(r1, d1) + np.outer(d1, r1)) * sc2 + np.outer(d1, d1) * scc2
            hess -= (r2 * s1 - d2 * sc1) - outer
        ll -= n * penalizer / 2.0 * float(beta @ beta)
        grad -= n * penalizer * beta
        hess -= n * penalizer * np.eye(p)
        return ll, grad, hess

    beta = np.zeros(p)
    ll, grad, hess = evaluate(beta)
    converged = False
    for _ in range(max_iter):
        step = np.linalg.solve(hess, -grad)
        t = 1.0
        while True:
            nb = beta + t * step
            nll, ngrad, nhess = evaluate(nb)
            if nll >= ll - 1e-12 or t < 1e-6:
                break
            t *= 0.5
        done = np.max(np.abs(nb - beta)) < tol or abs(nll - ll) < 1e-12 * max(1.0, abs(ll))
        beta, ll, grad, hess = nb, nll, ngrad, nhess
        if done:
            converged = True
            break
    se = np.sqrt(np.diag(np.linalg.inv(-hess)))
    model = CoxModel(list(covariates), beta, mean, sd, se=se, converged=converged)
    return attach_baseline(model, matrix)


def coefficient_table(spark, model: CoxModel) -> DataFrame:
    rows = [
        (c, float(b), float(m), float(s))
        for c, b, m, s in zip(model.covariates, model.coef, model.mean, model.scale)
    ]
    return spark.createDataFrame(rows, "covariate string, coef double, mean double, scale double")


def hazard_ratios(spark, model: CoxModel) -> DataFrame:
    zq = 1.959964
    rows = []
    for c, b, se in zip(model.covariates, model.coef, model.se):
        b, se = float(b), float(se)
        lo, hi = b - zq * se, b + zq * se
        z = b / se if se > 0 else float("nan")
        rows.append(
            (c, float(b), math.exp(b), float(se), lo, hi, math.exp(lo), math.exp(hi), z, normal_two_sided_p(z))
        )
    rows.sort(key=lambda r: -r[2])
    rows = [r + (i + 1,) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        rows,
        "covariate string, coef double, hazard_ratio double, se double, lower_95 double, upper_95 double, "
        "hr_lower_95 double, hr_upper_95 double, z double, p double, rank int",
    )


# --------------------------------------------------------------------------- predictions


def survival_probabilities(rows: DataFrame, model: CoxModel, times=SURVIVAL_TIMES) -> DataFrame:
    w = model.risk()
    s = {t: F.exp(F.lit(-model.cumulative_hazard_at(t)) * w) for t in times}
    return rows.select(
        "customer_id",
        *[s[t].alias(f"s_{t}") for t in times],
        *[(F.lit(1.0) - s[t]).alias(f"churn_risk_{t}d") for t in times],
    )


def median_lifetime(model: CoxModel, prefix: str = "") -> Column:
    """Smallest baseline duration u with exp(-H0(u) w) <= 0.5; null if none."""
    if len(model.baseline_durations) == 0:
        return F.lit(None).cast("double")
    base = F.array(
        *[
            F.struct(F.lit(float(u)).alias("u"), F.lit(float(h)).alias("h"))
            for u, h in zip(model.baseline_durations, model.baseline_cumhaz)
        ]
    )
    # Bound as the element of an array, so that the risk is computed once a row, not once a step.
    first = lambda w: F.try_element_at(F.filter(base, lambda e: F.exp(-e["h"] * w) <= 0.5), F.lit(1))["u"]
    return F.transform(F.array(model.risk(prefix)), first)[0]


def remaining_lifetime(rows: DataFrame, model: CoxModel, duration: str | None = "duration") -> DataFrame:
    med = median_lifetime(model)
    out = rows.select("*", med.alias("median_lifetime"))
    if duration is None:
        rem = F.col("median_lifetime")
    else:
        rem = F.when(
            F.col(duration).isNull(), F.col("median_lifetime")
        ).otherwise(F.greatest(F.lit(0.0), F.col("median_lifetime") - F.col(duration)))
    return out.select("customer_id", "median_lifetime", F.when(F.col("median_lifetime").isNotNull(), rem).alias("remaining_lifetime"))


def survival_curve(model: CoxModel, days: list[int], prefix: str = "") -> Column:
    """Array of (day, S(day)) for the given days; the risk is computed once a row."""
    hazards = F.array(*[F.struct(F.lit(int(d)).alias("day"), F.lit(model.cumulative_hazard_at(d)).alias("h")) for d in days])
    at = lambda w: F.transform(hazards, lambda e: F.struct(e["day"].alias("day"), F.exp(-e["h"] * w).alias("prob")))
    return F.transform(F.array(model.risk(prefix)), at)[0]


def partial_effects(matrix: DataFrame, model: CoxModel, covariate: str = "RFM_score", values=(3, 6, 9, 12, 15), times=SURVIVAL_TIMES) -> DataFrame:
    """Survival as one covariate varies, the others at their exact medians."""
    spark = matrix.sparkSession
    stacked = matrix.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in model.covariates])).alias("x")
    ).select("x.c", "x.v")
    meds = {r["c"]: float(r["q0"]) for r in exact_quantiles(stacked, ["c"], "v", [0.5]).collect()}
    out = []
    for v in values:
        lp = 0.0
        for c, b, m, s in zip(model.covariates, model.coef, model.mean, model.scale):
            x = float(v) if c == covariate else meds.get(c, 0.0)
            lp += b * (x - m) / s
        w = math.exp(lp)
        for t in times:
            out.append((int(v), int(t), math.exp(-model.cumulative_hazard_at(t) * w)))
    return spark.createDataFrame(out, f"{covariate} int, day int, survival double")


def survival_extremes(rows: DataFrame, model: CoxModel, k: int = 5, curves: int = 3) -> DataFrame:
    """The k lowest and k highest S(60), with daily curves for the first ``curves`` of each."""
    probs = rows.select("customer_id", *[c for c in rows.columns if c != "customer_id"]).withColumn(
        "s_60", F.exp(F.lit(-model.cumulative_hazard_at(60)) * model.risk())
    )
    low = probs.orderBy(F.col("s_60").asc(), F.col("customer_id").asc()).limit(k).withColumn("group_name", F.lit("lowest"))
    high = probs.orderBy(F.col("s_60").desc(), F.col("customer_id").asc()).limit(k).withColumn("group_name", F.lit("highest"))
    both = low.unionByName(high)
    w = Window.partitionBy("group_name").orderBy(
        F.when(F.col("group_name") == "lowest", F.col("s_60")).otherwise(-F.col("s_60")), F.col("customer_id")
    )
    both = both.withColumn("rank", F.row_number().over(w).cast("int"))
    curve = survival_curve(model, list(range(1, 366)))
    return both.select(
        "group_name", "rank", "customer_id", "s_60", F.when(F.col("rank") <= curves, curve).alias("curve")
    )


# --------------------------------------------------------------------------- concordance


#: Points that one task compares; more only need more tasks.
BLOCK_POINTS = 500_000


def longer_below(rank: np.ndarray, code: np.ndarray, rows: np.ndarray, asks: np.ndarray) -> int:
    """Pairs of an asking point and one of lower ``rank`` and higher ``code``, each point standing for ``rows``.

    Two ranks first differ in one binary digit, so each pair is counted once: at that digit,
    in the group of ranks that share all digits before it.
    """
    order = np.argsort(-code, kind="stable")
    rank, code, rows, asks = rank[order], code[order], rows[order], asks[order]
    total = 0
    for digit in range(int(rank.max(initial=0)).bit_length()):
        order = np.argsort(rank >> (digit + 1), kind="stable")  # the higher codes stay first
        low = (rank[order] >> digit) & 1 == 0
        higher = higher_codes(rank[order] >> (digit + 1), code[order], np.where(low, rows[order], 0))
        total += int((higher * rows[order])[~low & asks[order]].sum())
    return total


def higher_codes(group: np.ndarray, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows of the same group with a higher code, for points sorted by group and falling code."""
    before = np.cumsum(rows) - rows
    new_group = np.append(True, group[1:] != group[:-1])[: len(group)]
    new_code = new_group | np.append(True, code[1:] != code[:-1])[: len(group)]
    first = lambda new: np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return before[first(new_code)] - before[first(new_group)]


def _count_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Concordant and tied pairs within one block of points (w, code, rows)."""
    points = pd.concat([pd.DataFrame({"w": [], "code": [], "rows": []}), *batches])
    code, rows = points["code"].to_numpy(np.int64), points["rows"].to_numpy(np.int64)
    rank = np.unique(points["w"].to_numpy(float), return_inverse=True)[1]
    asks = code % 2 == 0
    order = np.lexsort((-code, rank))
    higher = higher_codes(rank[order], code[order], rows[order])
    tied = int((higher * rows[order])[asks[order]].sum())
    yield pd.DataFrame({"concordant": [longer_below(rank, code, rows, asks)], "tied": [tied]})


def concordance_index(matrix: DataFrame, model: CoxModel, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Harrell's C of the risk score against durations in whole days, over every comparable pair.

    A row's code is twice its duration, plus one if it has no event, so a row with an event is
    comparable with every row of a higher code, and concordant if that one's risk is lower.
    The points (risk, code) are sorted into blocks by risk, and pairs are counted inside each
    block.  Then each block becomes a few points, one per code, with its place as their risk,
    and the same is done again until one block holds all.  Counts are whole numbers, and no
    pair is written out.
    """
    spark = matrix.sparkSession
    code = 2 * F.col("duration").cast("long") + F.when(F.col("event") == 1, 0).otherwise(1)
    points = matrix.groupBy(model.risk().alias("w"), code.alias("code")).agg(F.count("*").alias("rows"))
    # Two rows per day of duration at most.
    days = points.groupBy("code").agg(F.sum("rows").alias("rows")).toPandas().sort_values("code", ascending=False)
    codes, rows = days["code"].to_numpy(np.int64), days["rows"].to_numpy(np.int64)
    comparable = int((higher_codes(np.zeros(len(codes)), codes, rows) * rows)[codes % 2 == 0].sum())
    blocks = max(1, math.ceil(points.count() / block_points))
    concordant, tied = 0, None
    while True:
        points = checkpoint(points.repartitionByRange(blocks, "w").withColumn("block", F.spark_partition_id()))
        found = points.select("w", "code", "rows").mapInPandas(_count_block, "concordant long, tied long")
        sums = found.agg(F.sum("concordant").alias("concordant"), F.sum("tied").alias("tied")).first()
        concordant += sums.concordant or 0
        # Later on, rows of equal risk are those of one block, whose pairs are counted already.
        tied = (sums.tied or 0) if tied is None else tied
        if blocks == 1:
            break
        points = points.groupBy(F.col("block").cast("double").alias("w"), "code").agg(F.sum("rows").alias("rows"))
        blocks = min(blocks - 1, max(1, math.ceil(points.count() / block_points)))
    c_index = (concordant + 0.5 * tied) / comparable if comparable else None
    return spark.createDataFrame(
        [(comparable, concordant, tied, c_index)], "comparable bigint, concordant bigint, tied bigint, c_index double"
    )
