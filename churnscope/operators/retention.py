"""Retention targeting: ranking, budget targets, evaluation, overlap and campaign ROI."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import safe_div
from churnscope.operators.ranking import attach_scalars, exact_quantiles, running_totals

RANK_STRATEGIES = ("high_clv_high_churn", "high_churn", "low_p_alive")
BUDGET_STRATEGIES = ("churn_score", "low_p_alive", "clv_x_risk")
MAX_TOP_K = 10_000
COST_PER_CUSTOMER = 50.0
SUCCESS_RATE = 0.30


def priority_scores(scores: DataFrame, strategy: str) -> DataFrame:
    """Priority of each buyer under a ranking strategy.

    high_clv_high_churn: min-max normalised CLV times churn probability (the
    min and max are one aggregate row); high_churn: churn probability;
    low_p_alive: 1 - P(alive).
    """
    base = scores.select("customer_id", "churn_probability", F.col("clv_bgnbd").alias("clv"), "p_alive")
    if strategy == "high_clv_high_churn":
        mm = base.agg(F.min("clv").alias("_lo"), F.max("clv").alias("_hi"))
        base = attach_scalars(base, mm)
        pr = (F.col("clv") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1e-6)) * F.col("churn_probability")
    elif strategy == "high_churn":
        pr = F.col("churn_probability")
    elif strategy == "low_p_alive":
        pr = F.lit(1.0) - F.col("p_alive")
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return base.select("customer_id", "churn_probability", "clv", pr.alias("priority_score"))


def rank_for_retention(scores: DataFrame, top_k: int = 100, strategy: str = "high_clv_high_churn") -> DataFrame:
    """Top ``top_k`` buyers by priority (ties by id); ``top_k`` is at most 10,000."""
    if not 1 <= top_k <= MAX_TOP_K:
        raise ValueError("top_k must be within 1..10000")
    pri = priority_scores(scores, strategy)
    order = [F.col("priority_score").desc(), F.col("customer_id").asc()]
    top = pri.orderBy(*order).limit(top_k)
    # At most 10,000 rows remain: numbering them is one small task.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "churn_probability",
        "clv",
        "priority_score",
    )


def budget_targets(c360: DataFrame, fraction: float = 0.2) -> DataFrame:
    """floor(n * fraction) targets per strategy, ranked exactly across the cluster.

    The budget grows with the customer base, so ranks come from distributed
    running totals rather than a sort in one task.
    """
    strategies = {
        "churn_score": (F.col("churn_probability"), True),
        "low_p_alive": (F.col("p_alive"), False),
        "clv_x_risk": (F.col("clv_bgnbd_12m") * F.col("churn_risk_60d"), True),
    }
    stacked = c360.select(
        "customer_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("strategy"),
                        v.alias("value"),
                        (-v if desc else v).alias("_key"),
                    )
                    for name, (v, desc) in strategies.items()
                ]
            )
        ).alias("x"),
    ).select("x.strategy", "customer_id", "x.value", "x._key")
    # Every strategy ranks the whole population, so each group's _n is n.
    ranked = running_totals(stacked, ["strategy"], ["_key", "customer_id"])
    targets = ranked.where(F.col("_pos") <= F.floor(F.col("_n") * fraction))
    qs = exact_quantiles(
        c360.select(F.lit(1).alias("_k"), "churn_probability", "p_alive")
        .select("_k", F.explode(F.array(
            F.struct(F.lit("churn_score").alias("strategy"), F.col("churn_probability").alias("v")),
            F.struct(F.lit("low_p_alive").alias("strategy"), F.col("p_alive").alias("v")),
        )).alias("x")).select("x.strategy", "x.v"),
        ["strategy"],
        "v",
        [1.0 - fraction, fraction],
    )
    cut = qs.select(
        "strategy",
        F.when(F.col("strategy") == "churn_score", F.col("q0")).otherwise(F.col("q1")).alias("cutoff"),
    )
    return targets.join(F.broadcast(cut), "strategy", "left").select(
        "strategy", F.col("_pos").cast("int").alias("rank"), "customer_id", "value", "cutoff"
    )


def strategy_evaluation(targets: DataFrame, c360: DataFrame) -> DataFrame:
    j = targets.select("strategy", "customer_id").join(c360, "customer_id", "inner")
    return j.groupBy("strategy").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_targets"),
        (F.lit(100.0) * F.avg("label")).alias("actual_churn_pct"),
        (F.lit(100.0) * F.avg("is_high_value")).alias("high_value_pct"),
        F.sum("clv_bgnbd_12m").alias("total_clv"),
        F.avg("churn_probability").alias("mean_churn_probability"),
        F.avg("p_alive").alias("mean_p_alive"),
        F.avg("clv_bgnbd_12m").alias("mean_clv"),
        F.avg("RFM_score").alias("mean_rfm_score"),
        F.avg("monetary").alias("mean_monetary"),
        F.avg("frequency").alias("mean_frequency"),
    )


def strategy_overlap(targets: DataFrame, c360: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Targets shared between strategies, from per-customer membership flags."""
    a, b, c = BUDGET_STRATEGIES
    flags = targets.groupBy("customer_id").agg(
        *[F.max((F.col("strategy") == s).cast("int")).alias(s) for s in BUDGET_STRATEGIES]
    )
    agg = flags.agg(
        F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias("ab"),
        F.count_if((F.col(a) == 1) & (F.col(c) == 1)).alias("ac"),
        F.count_if((F.col(b) == 1) & (F.col(c) == 1)).alias("bc"),
        F.count_if((F.col(a) == 1) & (F.col(b) == 1) & (F.col(c) == 1)).alias("abc"),
    )
    k = c360.agg(F.floor(F.count(F.lit(1)) * fraction).alias("_k"))
    out = attach_scalars(agg, k)
    rows = F.array(
        F.struct(F.lit(f"{a}&{b}").alias("combination"), F.col("ab").alias("count")),
        F.struct(F.lit(f"{a}&{c}").alias("combination"), F.col("ac").alias("count")),
        F.struct(F.lit(f"{b}&{c}").alias("combination"), F.col("bc").alias("count")),
        F.struct(F.lit("all_three").alias("combination"), F.col("abc").alias("count")),
    )
    return out.select(F.explode(rows).alias("x"), "_k").select(
        "x.combination",
        F.col("x.count").cast("bigint").alias("count"),
        (F.lit(100.0) * safe_div("x.count", "_k")).alias("pct_of_budget"),
    )


def campaign_roi(evaluation: DataFrame, cost: float = COST_PER_CUSTOMER, success: float = SUCCESS_RATE) -> DataFrame:
    c = F.col("n_targets") * F.lit(cost)
    retained = F.col("n_targets") * (F.col("actual_churn_pct") / 100.0) * F.lit(success)
    saved = retained * F.col("mean_clv")
    net = saved - c
    return evaluation.select(
        "strategy",
        "n_targets",
        "actual_churn_pct",
        "mean_clv",
        c.cast("double").alias("cost"),
        retained.alias("customers_retained"),
        saved.alias("value_saved"),
        net.alias("net_benefit"),
        F.when(c == 0, F.lit(0.0)).otherwise(F.lit(100.0) * net / c).alias("roi_pct"),
    )


def _strategy_order():
    return F.when(F.col("strategy") == BUDGET_STRATEGIES[0], 0).when(F.col("strategy") == BUDGET_STRATEGIES[1], 1).otherwise(2)


def with_best(roi: DataFrame) -> DataFrame:
    # Three rows, one per strategy.
    w = Window.orderBy(F.col("roi_pct").desc(), _strategy_order())
    return roi.withColumn("is_best", F.row_number().over(w) == 1)


def best_strategy(roi: DataFrame) -> DataFrame:
    return roi.orderBy(F.col("roi_pct").desc(), _strategy_order()).limit(1).select("strategy", "roi_pct", "net_benefit")


def top_targets(targets: DataFrame, c360: DataFrame, k: int = 10) -> DataFrame:
    top = targets.where(F.col("rank") <= k).select("strategy", "rank", "customer_id")
    return top.join(c360, "customer_id", "left").select(
        "strategy", "rank", "customer_id", "segment", "clv_bgnbd_12m", "churn_probability", "p_alive"
    )


def campaign_groups(targets: DataFrame, seed: int = 42, held_out_pct: int = 20) -> DataFrame:
    """``targets`` with ``group``: 'treated', or 'held_out' for about ``held_out_pct`` percent.

    The group follows from ``seed`` and the id alone, so a customer is in the same one under
    every strategy and in every run.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id")))
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return targets.withColumn("group", F.when(draw < held_out_pct, "held_out").otherwise("treated"))


def campaign_uplift(grouped: DataFrame, labels: DataFrame) -> DataFrame:
    """Later churn of treated and held-out targets by strategy, and the points that treatment saved.

    ``labels`` has ``customer_id`` and ``label`` (1: churned).  Empty groups are rows too; they
    leave the uplift null.
    """
    found = (
        grouped.join(labels.select("customer_id", "label"), "customer_id", "left")
        .groupBy("strategy", "group")
        .agg(F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("churned"))
    )
    every = [(s, g) for s in BUDGET_STRATEGIES for g in ("treated", "held_out")]
    rows = grouped.sparkSession.createDataFrame(every, "strategy string, group string")
    rows = rows.join(found, ["strategy", "group"], "left").fillna(0)
    rows = rows.withColumn("churn_pct", F.lit(100.0) * safe_div("churned", "customers"))
    of = lambda group: F.max(F.when(F.col("group") == group, F.col("churn_pct"))).over(Window.partitionBy("strategy"))
    return rows.withColumn("uplift_points", of("held_out") - of("treated"))
