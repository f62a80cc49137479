"""Customer lifetime value: expected spend, BG/NBD value and survival-weighted value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions import bgnbd as formulas
from churnscope.functions.bgnbd import BgNbdParams, GammaGammaParams
from churnscope.operators.bgnbd import expected_purchase_grid, with_p_alive
from churnscope.operators.profiling import guarded_corr
from churnscope.operators.ranking import attach_scalars, exact_quantiles
from churnscope.operators.survival import CoxModel

MONTHLY_DISCOUNT = 0.01
CLV_HORIZONS = (6, 12, 24)
MAX_HORIZON_MONTHS = 36
SURVIVAL_GRID = (30, 60, 90, 180, 365)


def annuity(months: float, d: float = MONTHLY_DISCOUNT) -> float:
    return months if d == 0 else (1.0 - (1.0 + d) ** (-months)) / d


def expected_order_value(summary: DataFrame, gg: GammaGammaParams) -> DataFrame:
    """Model spend per purchase of repeat buyers and its gap to the observed mean."""
    rep = summary.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))
    em = formulas.expected_avg_spend(gg, F.col("frequency"), F.col("monetary_value"))
    out = rep.select("customer_id", "frequency", "monetary_value", em.alias("expected_avg_profit"))
    return out.select(
        "*",
        (F.col("expected_avg_profit") - F.col("monetary_value")).alias("diff"),
        (F.lit(100.0) * (F.col("expected_avg_profit") - F.col("monetary_value")) / F.col("monetary_value")).alias(
            "diff_pct"
        ),
    )


def discounted_sum(grid: str, months: Column | int, d: float = MONTHLY_DISCOUNT) -> Column:
    """sum_{i=1..M} (g[i] - g[i-1]) / (1+d)^i with g[0] = 0, over an array column of G(30 i)."""
    m = F.lit(months) if isinstance(months, int) else months
    return F.aggregate(
        F.sequence(F.lit(1), m),
        F.lit(0.0),
        lambda acc, i: acc
        + (F.element_at(F.col(grid), i) - F.when(i > 1, F.element_at(F.col(grid), i - 1)).otherwise(F.lit(0.0)))
        / F.pow(F.lit(1.0 + d), i),
    )


def clv_bgnbd(
    summary_rows: DataFrame,
    bg: BgNbdParams,
    gg: GammaGammaParams,
    horizons: Sequence[int] = CLV_HORIZONS,
    max_months: int | None = None,
) -> DataFrame:
    """Discounted expected purchases per month times expected spend.

    ``summary_rows`` is a per-buyer summary (frequency, recency, T,
    monetary_value).  Adds ``expected_avg_profit``, ``p_alive``, ``_g`` (the
    grid G(30 i)) and ``clv_{M}m`` for each horizon; NaN becomes 0.
    """
    months = max_months or max(horizons)
    s = with_p_alive(summary_rows, bg)
    s = s.withColumn(
        "expected_avg_profit", formulas.expected_avg_spend(gg, F.col("frequency"), F.col("monetary_value"))
    )
    s = expected_purchase_grid(s, bg, [30.0 * i for i in range(1, months + 1)])
    for h in horizons:
        v = F.col("expected_avg_profit") * F.col("p_alive") * discounted_sum("_g", h)
        s = s.withColumn(f"clv_{h}m", F.when(F.isnan(v), F.lit(0.0)).otherwise(v))
    return s


def clv_for_horizon(df: DataFrame, months: Column) -> Column:
    """CLV of a row of :func:`clv_bgnbd` output at a per-row horizon (months <= grid size)."""
    v = F.col("expected_avg_profit") * F.col("p_alive") * discounted_sum("_g", months)
    return F.when(F.isnan(v), F.lit(0.0)).otherwise(v)


def survival_grid_mean(model: CoxModel, months: int, prefix: str = "") -> Column:
    days = [t for t in SURVIVAL_GRID if t <= 30 * months]
    w = model.risk(prefix)
    terms = [F.exp(F.lit(-model.cumulative_hazard_at(t)) * w) for t in days]
    return sum(terms[1:], terms[0]) / F.lit(float(len(terms)))


def observed_rate() -> Column:
    """Purchases per 30 days: (x + 1) / (T / 30), or 0.5 when T <= 0."""
    return F.when(F.col("T") <= 0, F.lit(0.5)).otherwise((F.col("frequency") + 1) / (F.col("T") / 30.0))


def clv_survival_empirical_value(model: CoxModel, months: int, gg: GammaGammaParams, prefix: str = "") -> Column:
    """max(0, E[M] * rate * mean S(grid) * annuity(M)) on a row with summary and covariates."""
    em = formulas.expected_avg_spend(gg, F.col("frequency"), F.col("monetary_value"))
    v = em * observed_rate() * survival_grid_mean(model, months, prefix) * F.lit(annuity(months))
    return F.greatest(F.lit(0.0), v)


def clv_survival_notebook(
    table_probs: DataFrame,
    summary_train: DataFrame,
    summary_rows: DataFrame,
    bg: BgNbdParams,
    gg: GammaGammaParams,
) -> DataFrame:
    """Survival-weighted 12-month value of each survival-table customer.

    E[M] from the training summary when x > 0, m > 0 and p x + q > 1, else the
    customer's mean amount; rate = E[Y(60)] / 2; S = mean of S(30, 60, 90, 180).
    """
    months = 365.0 / 30.0
    st = with_p_alive(summary_train, bg)
    st = expected_purchase_grid(st, bg, [60.0])
    st = st.select(
        "customer_id",
        F.col("frequency").alias("_x"),
        F.col("monetary_value").alias("_m"),
        (F.col("p_alive") * F.col("_g")[0] / 2.0).alias("monthly_purchases"),
    )
    j = table_probs.join(st, "customer_id", "left").join(
        summary_rows.select("customer_id", F.col("monetary_value").alias("_mean_amount")), "customer_id", "left"
    )
    p, q, v = gg.p, gg.q, gg.v
    x, m = F.col("_x"), F.col("_m")
    ok = (x > 0) & (m > 0) & (F.lit(p) * x + F.lit(q) > 1)
    em = F.when(ok, F.lit(p) * (F.lit(v) + x * m) / (F.lit(p) * x + F.lit(q) - 1)).otherwise(F.col("_mean_amount"))
    s = (F.col("s_30") + F.col("s_60") + F.col("s_90") + F.col("s_180")) / 4.0
    clv = F.greatest(
        F.lit(0.0), F.coalesce(em, F.lit(0.0)) * F.col("monthly_purchases") * s * F.lit(annuity(months))
    )
    return j.select(
        "customer_id",
        em.alias("expected_avg_profit"),
        "monthly_purchases",
        s.alias("avg_survival"),
        clv.alias("clv_survival_12m"),
    )


def clv_horizon_summary(clv: DataFrame, horizons: Sequence[int] = CLV_HORIZONS) -> DataFrame:
    stacked = clv.select(
        F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"clv_{h}m").alias("v")) for h in horizons])).alias("x")
    ).select(F.col("x.h").alias("horizon_months"), F.col("x.v").alias("v"))
    basic = stacked.groupBy("horizon_months").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.sum("v").alias("total"),
    )
    qs = exact_quantiles(stacked, ["horizon_months"], "v", [0.25, 0.5, 0.75])
    return basic.join(qs, "horizon_months", "left").select(
        F.col("horizon_months").cast("int"),
        F.col("count").cast("bigint"),
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q75"),
        "max",
        "total",
    )


def top_clv_customers(clv: DataFrame, k: int = 10) -> DataFrame:
    top = clv.orderBy(F.col("clv_12m").desc(), F.col("customer_id").asc()).limit(k)
    from pyspark.sql import Window

    # At most k rows: numbering them is a single small task.
    w = Window.orderBy(F.col("clv_12m").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "clv_12m",
        "frequency",
        "recency",
        "T",
        "monetary_value",
    )


def clv_comparison(both: DataFrame) -> DataFrame:
    """Distribution of both CLVs and their difference, plus their correlation."""
    d = both.withColumn("difference", F.col("clv_survival") - F.col("clv_bgnbd"))
    corr = d.agg(guarded_corr("clv_bgnbd", "clv_survival").alias("corr"))
    stacked = d.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("v")) for c in ("clv_bgnbd", "clv_survival", "difference")])
        ).alias("x")
    ).select("x.measure", "x.v")
    basic = stacked.groupBy("measure").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    med = exact_quantiles(stacked, ["measure"], "v", [0.5])
    out = attach_scalars(basic.join(med, "measure", "left"), corr)
    return out.select(
        "measure", F.col("n").cast("bigint"), "mean", F.col("q0").alias("median"), "std", "min", "max", "corr"
    )


def clv_by_p_alive(both: DataFrame) -> DataFrame:
    from churnscope.functions.columns import p_alive_band

    return (
        both.groupBy(p_alive_band("p_alive").alias("band"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("clv_bgnbd").alias("mean_clv_bgnbd"),
            F.avg("clv_survival").alias("mean_clv_survival"),
        )
        .select("band", F.col("customers").cast("bigint"), "mean_clv_bgnbd", "mean_clv_survival")
    )


def survival_grid_mean_col(model: CoxModel, months: Column, prefix: str = "") -> Column:
    """Mean S(t) over the grid days t <= 30 * months, for a per-row horizon."""
    w = model.risk(prefix)
    total = F.lit(0.0)
    count = F.lit(0)
    for t in SURVIVAL_GRID:
        inside = F.lit(t) <= months * 30
        total = total + F.when(inside, F.exp(F.lit(-model.cumulative_hazard_at(t)) * w)).otherwise(F.lit(0.0))
        count = count + inside.cast("int")
    return total / count


def clv_survival_empirical_col(model: CoxModel, months: Column, gg: GammaGammaParams, prefix: str = "") -> Column:
    """:func:`clv_survival_empirical_value` with the horizon taken from a column."""
    em = formulas.expected_avg_spend(gg, F.col("frequency"), F.col("monetary_value"))
    ann = (F.lit(1.0) - F.pow(F.lit(1.0 + MONTHLY_DISCOUNT), -months)) / F.lit(MONTHLY_DISCOUNT)
    return F.greatest(F.lit(0.0), em * observed_rate() * survival_grid_mean_col(model, months, prefix) * ann)
