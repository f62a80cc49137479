"""How groups of customers develop from month to month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import safe_div
from churnscope.operators.ranking import attach_scalars

INACTIVE = "Inactive"


def cohort_retention(master: DataFrame, tx: DataFrame) -> DataFrame:
    """Share of each monthly signup cohort that buys in each month, from the cohort's own to the last with purchases.

    A cohort counts all its customers, also those who never buy; customers without a signup
    date belong to none.  Months without buyers are rows with 0.
    """
    members = master.where("signup_date IS NOT NULL").select("customer_id", F.trunc("signup_date", "month").alias("cohort"))
    active = tx.select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    buyers = members.join(active, "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("buyers"))
    # One row per cohort and month from here on.
    sizes = members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    last = tx.agg(F.trunc(F.max("transaction_date"), "month").alias("_last"))
    months = F.explode(F.sequence("cohort", "_last", F.expr("INTERVAL 1 MONTH")))
    grid = attach_scalars(sizes, last).where("cohort <= _last").select("cohort", "cohort_size", months.alias("month"))
    bought = F.coalesce("buyers", F.lit(0))
    return grid.join(buyers, ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        F.date_format("month", "yyyy-MM").alias("month"),
        F.months_between("month", "cohort").cast("int").alias("months_since_signup"),
        "cohort_size",
        bought.alias("buyers"),
        (bought / F.col("cohort_size")).alias("retention"),
    )


def segment_migration(snapshots: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Customers who moved from each segment to each other between successive cutoffs.

    ``snapshots`` holds the customers active at each of ``cutoffs``.  Those who are not in the
    next snapshot move to ``Inactive``; customers who appear there first start no move.
    """
    cutoffs = sorted(set(cutoffs))
    following = F.create_map(*[F.lit(d) for pair in zip(cutoffs, cutoffs[1:], strict=False) for d in pair])
    own = Window.partitionBy("customer_id").orderBy("snapshot_date")  # at most one row per cutoff
    moves = snapshots.select(
        F.col("snapshot_date").alias("from_cutoff"),
        F.try_element_at(following, F.col("snapshot_date")).alias("to_cutoff"),
        F.col("segment").alias("from_segment"),
        F.lead(F.struct("snapshot_date", "segment")).over(own).alias("_next"),
    ).where("to_cutoff IS NOT NULL")
    stays = F.col("_next.snapshot_date") == F.col("to_cutoff")
    counts = moves.groupBy(
        "from_cutoff", "to_cutoff", "from_segment", F.when(stays, F.col("_next.segment")).otherwise(INACTIVE).alias("to_segment")
    ).agg(F.count("*").alias("customers"))
    all_moves = F.sum("customers").over(Window.partitionBy("from_cutoff", "from_segment"))
    return counts.withColumn("share", F.col("customers") / all_moves)


def customer_base_movement(tx: DataFrame, window: int = 60) -> DataFrame:
    """Customers gained, lost and won back in each month, with the share lost.

    A buyer is active at a month's end if the latest purchase is at most ``window`` days old.
    Every month from the first purchase to the last is a row, and later purchases never
    change it.
    """
    month = F.trunc("transaction_date", "month")
    last_days = tx.groupBy("customer_id", month.alias("bought")).agg(F.max("transaction_date").alias("day"))
    # A purchase keeps its buyer active at every month's end within the window.
    ends = F.sequence("bought", F.trunc(F.date_add("day", window + 1), "month"), F.expr("INTERVAL 1 MONTH"))
    kept = F.filter(ends, lambda m: F.last_day(m) <= F.date_add(F.col("day"), window))
    # The month of purchase itself always counts: it ends within 31 days.
    active = last_days.select("customer_id", F.explode(kept).alias("month")).distinct()
    own = Window.partitionBy("customer_id").orderBy("month")  # at most one row per month
    steps = active.select(
        "month",
        (F.lag("month").over(own) == F.add_months("month", -1)).alias("_stayed"),
        F.lag("month").over(own).isNull().alias("_new"),
        F.coalesce(F.lead("month").over(own) != F.add_months("month", 1), F.lit(True)).alias("_leaves"),
    )
    counts = steps.groupBy("month").agg(
        F.count("*").alias("closing"),
        F.count_if("_new").alias("new_customers"),
        F.count_if(~F.col("_new") & ~F.col("_stayed")).alias("won_back"),
        F.count_if("_leaves").alias("_leaving"),
    )
    span = tx.agg(F.trunc(F.min("transaction_date"), "month").alias("a"), F.trunc(F.max("transaction_date"), "month").alias("b"))
    months = span.where("a IS NOT NULL").select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    before = Window.orderBy("month")  # one row per month
    rows = months.join(counts, "month", "left").fillna(0)
    rows = rows.withColumns({"opening": F.lag("closing", 1, 0).over(before), "lost": F.lag("_leaving", 1, 0).over(before)})
    return rows.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "opening", "new_customers", "won_back", "lost", "closing",
        safe_div("lost", "opening").alias("churn_rate"),
    )


#: The recommended contact lists: priority, and the rule on recency and scores.
ACTIONS = {
    "re_engagement": ("high", "recency BETWEEN 20 AND 30"),
    "churn_analysis": ("high", "recency BETWEEN 31 AND 60"),
    "loyalty": ("medium", "recency <= 30 AND F_score >= 4"),
    "upselling": ("low", "recency <= 30 AND M_score <= 2"),
}


def customer_action_lists(scores: DataFrame) -> DataFrame:
    """One row per contact list and buyer on it, from RFM scores with their metrics.

    ``recency`` counts days to the day after the last one observed; lists count to that day.
    """
    rows = scores.withColumn("recency", F.col("recency") - 1)
    lists = [F.when(F.expr(rule), F.struct(F.lit(name).alias("action"), F.lit(priority).alias("priority"))) for name, (priority, rule) in ACTIONS.items()]
    return rows.select(F.explode(F.array_compact(F.array(*lists))).alias("x"), "*").select(
        "x.action", "x.priority", "customer_id", "recency", "frequency", F.col("monetary").alias("avg_amount")
    )
