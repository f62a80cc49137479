"""Recency, frequency and monetary (RFM) metrics, scores and segments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import (
    MONETARY_AT_LEAST,
    RECENCY_BELOW,
    REPEATS_AT_LEAST,
    days_between,
    is_at_risk,
    is_high_value,
    last_of_quintile,
    pct,
    rfm_segment,
    safe_div,
    threshold_score,
)
from churnscope.operators.ranking import attach_scalars, exact_quantiles, global_ranks
from churnscope.session import checkpoint, stored


def rfm_metrics(tx: DataFrame, obs: dt.date) -> DataFrame:
    """Whole-history RFM per buyer from purchases dated before ``obs``."""
    o = F.lit(obs)
    return (
        tx.where(F.col("transaction_date") < o)
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_purchase"),
            F.min("transaction_date").alias("first_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.avg("amount").alias("monetary"),
            F.sum("amount").alias("total_spent"),
        )
        .select(
            "customer_id",
            days_between(o, "last_purchase").alias("recency"),
            "frequency",
            "monetary",
            "total_spent",
            "first_purchase",
            "last_purchase",
            days_between(o, "first_purchase").alias("customer_age_days"),
        )
    )


# Ranks of approximate percentiles are off by at most this share of the rows.
PERCENTILE_ERROR = 1e-4


def _quintile_ends(df: DataFrame, group_cols: list[str], metrics: dict[str, str], key: str) -> DataFrame:
    """The last row ``(value, key)`` of each of the first four quintiles, per group.

    One row per group with an array ``_ends_<name>`` for each metric.  Approximate percentiles
    bracket each end; only the rows inside the brackets are ranked, exactly.
    """
    named = F.array(*[F.struct(F.lit(name).alias("m"), F.col(c).cast("double").alias("v")) for name, c in metrics.items()])
    stacked = df.select(*group_cols, F.col(key).alias("_key"), F.explode(named).alias("x"))
    stacked = stacked.select(*group_cols, "_key", F.col("x.m").alias("_metric"), F.col("x.v").alias("_value"))
    groups = [*group_cols, "_metric"]
    near = [min(1.0, max(0.0, q / 5 + side * 3 * PERCENTILE_ERROR)) for q in range(1, 5) for side in (-1, 1)]
    brackets = stacked.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.percentile_approx("_value", near, round(1 / PERCENTILE_ERROR)).alias("_near")
    )
    ends = [f"_q{q}" for q in range(1, 5)]
    value, matches = F.col("_value"), [F.col(g).eqNullSafe(F.col(f"_b_{g}")) for g in groups]

    def bracketed(limits: DataFrame) -> DataFrame:
        limits = limits.select(*[F.col(g).alias(f"_b_{g}") for g in groups], *[c for c in limits.columns if c not in groups])
        return stacked.join(F.broadcast(limits), matches).drop(*[f"_b_{g}" for g in groups])

    # One row per group and metric from here on.
    brackets = checkpoint(brackets)
    low, high = [F.col("_near")[2 * i] for i in range(4)], [F.col("_near")[2 * i + 1] for i in range(4)]
    counts = bracketed(brackets).groupBy(*groups).agg(
        F.first("_rows").alias("_rows"),
        F.first("_near").alias("_near"),
        *[F.count_if(value.isNull() | (value < low[i])).alias(f"_below{i}") for i in range(4)],
        *[F.count_if((value >= low[i]) & (value <= high[i])).alias(f"_in{i}") for i in range(4)],
    )
    limits = []
    for i in range(4):
        place = last_of_quintile(i + 1, F.col("_rows"))
        hit = F.coalesce((place > F.col(f"_below{i}")) & (place <= F.col(f"_below{i}") + F.col(f"_in{i}")), F.lit(False))
        # A bracket that misses its end gives way to the whole group.
        limits.append(
            F.struct(
                F.lit(i).alias("q"),
                hit.alias("hit"),
                low[i].alias("low"),
                high[i].alias("high"),
                F.when(hit, place - F.col(f"_below{i}")).otherwise(place).alias("place"),
            ).alias(ends[i])
        )
    limits = checkpoint(counts.select(*groups, F.array(*limits).alias("_limits")))
    inside = F.filter("_limits", lambda x: ~x.hit | ((value >= x.low) & (value <= x.high)))
    rows = bracketed(limits).select(*groups, "_key", "_value", F.explode(inside).alias("x"))
    rows = rows.select(*groups, "_key", "_value", F.col("x.q").alias("_q"), F.col("x.place").alias("_place"))
    found = global_ranks(rows, [*groups, "_q"], ["_value", "_key"]).where(F.col("_pos") == F.col("_place"))
    end = F.struct(F.col("_value").alias("v"), F.col("_key").alias("k"))
    by_group = found.groupBy(*group_cols) if group_cols else found.groupBy()
    return by_group.agg(
        *[
            F.array(*[F.max(F.when((F.col("_metric") == name) & (F.col("_q") == i), end)) for i in range(4)]).alias(f"_ends_{name}")
            for name in metrics
        ]
    )


def with_rank_quintiles(
    df: DataFrame, group_cols: Sequence[str], metrics: dict[str, str], key: str = "customer_id"
) -> DataFrame:
    """``df`` with the rank quintile of each metric within its group, ties broken by ``key``.

    ``metrics`` maps an output name to a metric column.  ``df`` is read several times and
    must give the same values each time, so store it first.
    """
    group_cols = list(group_cols)
    ends = checkpoint(_quintile_ends(df, group_cols, metrics, key))
    if group_cols:
        ends = ends.select(*[F.col(g).alias(f"_e_{g}") for g in group_cols], *[f"_ends_{name}" for name in metrics])
        out = df.join(F.broadcast(ends), [F.col(g).eqNullSafe(F.col(f"_e_{g}")) for g in group_cols])
    else:
        out = attach_scalars(df, ends)
    buckets = {}
    for name, column in metrics.items():
        row = F.struct(F.col(column).cast("double").alias("v"), F.col(key).alias("k"))
        buckets[name] = sum(((row > F.col(f"_ends_{name}")[i]).cast("int") for i in range(4)), F.lit(1))
    return out.withColumns(buckets).drop(*[f"_e_{g}" for g in group_cols], *[f"_ends_{name}" for name in metrics])


def rank_quintiles(
    df: DataFrame,
    group_cols: Sequence[str],
    metrics: dict[str, str],
    key: str = "customer_id",
) -> DataFrame:
    """Rank quintile of each metric within each group, ties broken by ``key``.

    Returns ``group_cols``, ``key`` and one bucket column per output name.
    """
    kept = stored(df.select(key, *group_cols, *dict.fromkeys(metrics.values())))
    return with_rank_quintiles(kept, group_cols, metrics, key).select(key, *group_cols, *metrics)


def rfm_rank_scores(rfm: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """R, F, M quintiles of first-come ranks (R reversed) and their sum."""
    b = rank_quintiles(
        rfm, group_cols, {"_rb": "recency", "F_score": "frequency", "M_score": "monetary"}
    )
    return b.select(
        *group_cols,
        "customer_id",
        (F.lit(6) - F.col("_rb")).cast("int").alias("R_score"),
        F.col("F_score").cast("int"),
        F.col("M_score").cast("int"),
        (F.lit(6) - F.col("_rb") + F.col("F_score") + F.col("M_score")).cast("int").alias("RFM_score"),
    )


def rfm_value_scores(rfm: DataFrame) -> DataFrame:
    """R cut at the 20/40/60/80% recency values; F and M rank quintiles.

    R = 5 minus the number of edges strictly below the recency.  If two edges
    coincide the cut is undefined and R and the total are null for every row.
    """
    edges = exact_quantiles(
        rfm.withColumn("_k", F.lit(1)), ["_k"], "recency", [0.2, 0.4, 0.6, 0.8], discrete=True
    ).drop("_k")
    edges = edges.withColumn(
        "_distinct",
        (F.col("q0") < F.col("q1")) & (F.col("q1") < F.col("q2")) & (F.col("q2") < F.col("q3")),
    )
    fm = rfm_rank_scores(rfm).select("customer_id", "F_score", "M_score")
    r = attach_scalars(rfm.select("customer_id", "recency", "frequency", "monetary"), edges)
    below = sum((F.col(f"q{i}") < F.col("recency")).cast("int") for i in range(4))
    r = r.withColumn(
        "R_score", F.when(F.col("_distinct"), (F.lit(5) - below).cast("int"))
    )
    out = r.join(fm, "customer_id", "inner")
    return out.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "R_score",
        "F_score",
        "M_score",
        (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int").alias("RFM_score"),
    )


def rfm_threshold_scores(summary: DataFrame) -> DataFrame:
    """Fixed-threshold scores from recency, repeat count and mean spend.

    ``summary`` has ``recency`` (days since the last purchase), ``repeats`` and
    ``monetary``.
    """
    r = threshold_score("recency", RECENCY_BELOW, below=True)
    f = threshold_score("repeats", REPEATS_AT_LEAST, below=False)
    m = threshold_score("monetary", MONETARY_AT_LEAST, below=False)
    return summary.select(
        "customer_id",
        r.alias("R_score"),
        f.alias("F_score"),
        m.alias("M_score"),
        (r + f + m).cast("int").alias("RFM_score"),
    )


def with_segments(scores: DataFrame) -> DataFrame:
    seg = rfm_segment("R_score", "F_score")
    return scores.withColumn("segment", seg).withColumn(
        "is_high_value", is_high_value("RFM_score")
    ).withColumn("is_at_risk", is_at_risk("segment"))


def rfm_segments(scores: DataFrame) -> DataFrame:
    return with_segments(scores).select("customer_id", "RFM_score", "segment", "is_high_value", "is_at_risk")


def segment_summary(segments: DataFrame, rfm: DataFrame) -> DataFrame:
    """Size, share and spend per segment plus an ``ALL`` row."""
    j = segments.join(rfm.select("customer_id", "monetary", "total_spent"), "customer_id", "inner")
    total = j.agg(F.count(F.lit(1)).alias("_all"))
    rolled = j.rollup("segment").agg(
        F.grouping("segment").alias("_g"),
        F.count(F.lit(1)).alias("customers"),
        F.avg("monetary").alias("mean_monetary"),
        F.avg("total_spent").alias("mean_total_spent"),
        (F.lit(100.0) * F.avg("is_high_value")).alias("high_value_pct"),
        (F.lit(100.0) * F.avg("is_at_risk")).alias("at_risk_pct"),
    )
    out = attach_scalars(rolled, total)
    return out.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("segment")).alias("segment"),
        F.col("customers").cast("bigint").alias("customers"),
        pct("customers", "_all").alias("share_pct"),
        "mean_monetary",
        "mean_total_spent",
        "high_value_pct",
        "at_risk_pct",
    )


def churn_by_segment(segments: DataFrame, labels: DataFrame, window: int = 60) -> DataFrame:
    j = segments.join(labels.select("customer_id", f"churn_{window}d"), "customer_id", "inner")
    rolled = j.rollup("segment").agg(
        F.grouping("segment").alias("_g"),
        F.count(F.lit(1)).alias("customers"),
        F.sum(f"churn_{window}d").alias("churned"),
    )
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("segment")).alias("segment"),
        F.col("customers").cast("bigint").alias("customers"),
        F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
        safe_div("churned", "customers").alias("churn_rate"),
    )


def churn_by_rfm_score(segments: DataFrame, labels: DataFrame, window: int = 60) -> DataFrame:
    j = segments.join(labels.select("customer_id", f"churn_{window}d"), "customer_id", "inner")
    return (
        j.where(F.col("RFM_score").isNotNull())
        .groupBy("RFM_score")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum(f"churn_{window}d").alias("churned"))
        .select(
            F.col("RFM_score").cast("int"),
            F.col("customers").cast("bigint"),
            F.col("churned").cast("bigint"),
            safe_div("churned", "customers").alias("churn_rate"),
        )
    )
