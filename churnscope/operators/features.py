"""Point-in-time churn features and labels at one or many cutoffs.

A snapshot at cutoff ``obs`` uses only purchases in the history window
``[obs - W, obs)`` for its 48 features and the horizon ``[obs, obs + H)`` for
its label.  Many cutoffs are computed in one pass: each customer's purchases are
gathered and sorted once, and the statistics of every cutoff are computed from the
rows inside its window.  Very busy days are summed up in one row, which bounds a
hot customer's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import periods
from churnscope.functions.columns import (
    EPS,
    ieee_div,
    is_at_risk,
    is_high_value,
    rfm_segment,
)
from churnscope.operators.ranking import bounded_broadcast, exact_quantiles
from churnscope.operators.rfm import with_rank_quintiles
from churnscope.session import stored

HISTORY_DAYS = 90
HORIZON_DAYS = 60

# The 48 model features in model order.
FEATURE_COLUMNS = [
    "recency",
    "frequency",
    "monetary",
    "total_spent",
    "customer_age_days",
    "active_duration",
    "avg_transaction",
    "std_transaction",
    "median_transaction",
    "purchase_frequency_rate",
    "avg_days_between_purchases",
    "cv_spending",
    "spending_per_day",
    "recent_30d_frequency",
    "recent_30d_amount",
    "recent_30d_avg",
    "previous_30d_frequency",
    "previous_30d_amount",
    "previous_30d_avg",
    "last_90d_frequency",
    "last_90d_amount",
    "frequency_trend",
    "amount_trend",
    "frequency_trend_ratio",
    "amount_trend_ratio",
    "is_frequency_declining",
    "is_amount_declining",
    "is_declining",
    "no_activity_30d",
    "no_activity_60d",
    "mean_interval",
    "std_interval",
    "min_interval",
    "max_interval",
    "last_interval",
    "cv_interval",
    "recency_vs_mean_interval",
    "R_score",
    "F_score",
    "M_score",
    "RFM_score",
    "is_high_value",
    "is_at_risk",
    "recency_to_tenure_ratio",
    "recent_frequency_ratio",
    "recent_amount_ratio",
    "recent_avg_vs_overall",
    "RFM_score_normalized",
]

# The nine covariates of the survival model.
COX_COVARIATES = [
    "recency",
    "frequency",
    "monetary",
    "RFM_score",
    "purchase_frequency_rate",
    "recent_30d_frequency",
    "frequency_trend",
    "is_declining",
    "cv_spending",
]

SNAPSHOT_COLUMNS = (
    ["customer_id", "snapshot_date", "first_purchase", "last_purchase"]
    + FEATURE_COLUMNS
    + ["segment", "label", "churn_label", "label_complete"]
)

# Monthly training cutoffs and the later test cutoff of the churn models.
TRAIN_CUTOFFS = [
    dt.date(2025, 3, 31),
    dt.date(2025, 4, 30),
    dt.date(2025, 5, 31),
    dt.date(2025, 6, 30),
    dt.date(2025, 7, 31),
    dt.date(2025, 8, 31),
    dt.date(2025, 9, 30),
]
TEST_CUTOFF = dt.date(2025, 10, 31)
# All month ends with 90 days of history.
MONTH_ENDS = [*TRAIN_CUTOFFS, TEST_CUTOFF, dt.date(2025, 11, 30), dt.date(2025, 12, 31)]


def history_future_split(
    tx: DataFrame, obs: dt.date, history: int = HISTORY_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Tag purchases as 'history' ``[obs-W, obs)`` or 'future' ``[obs, obs+H)``.

    Other rows are dropped.  An empty history is an error.
    """
    lo = obs - dt.timedelta(days=history)
    hi = obs + dt.timedelta(days=horizon)
    d = F.col("transaction_date")
    out = tx.where((d >= F.lit(lo)) & (d < F.lit(hi))).select(
        "customer_id",
        "transaction_date",
        "amount",
        F.when(d < F.lit(obs), F.lit("history")).otherwise(F.lit("future")).alias("period"),
    )
    if out.where(F.col("period") == "history").isEmpty():
        raise ValueError(f"no purchases in the history window [{lo}, {obs})")
    return out


def tag_cutoffs(tx: DataFrame, cutoffs: Sequence[dt.date], history: int, horizon: int, keep: Sequence[str] = ()) -> DataFrame:
    """Each purchase once for every cutoff whose window ``[cutoff - history, cutoff + horizon)`` holds it."""
    lo = min(cutoffs) - dt.timedelta(days=history)
    hi = max(cutoffs) + dt.timedelta(days=horizon)
    d = F.col("transaction_date")
    # Overall bounds as literals so the scan can skip files and row groups.
    columns = ["customer_id", "transaction_date", "amount", *keep]
    scoped = tx.where((d >= F.lit(lo)) & (d < F.lit(hi))).select(*columns)
    # The cutoffs are a short parameter list: each purchase line is tagged with
    # the cutoffs whose window holds it by a projection, with no join at all.
    windows = F.filter(
        F.array(*[F.lit(c) for c in sorted(set(cutoffs))]),
        lambda c: (d >= F.date_sub(c, history)) & (d < F.date_add(c, horizon)),
    )
    tagged = scoped.select(*columns, F.explode(windows).alias("snapshot_date"))
    return tagged.withColumn("_days_before", F.datediff(F.col("snapshot_date"), d))


# A customer's day with more than this many lines over the days of history keeps no single
# amounts, so that no group gathers more lines than this; medians of groups with such days
# come from the distributed exact quantiles.
MEDIAN_SPLIT_ROWS = 1_000_000


def _customer_purchases(scoped: DataFrame, day_lines: int) -> DataFrame:
    """Purchase lines gathered by customer and sorted by date, in the form that ``period_statistics`` reads.

    A day of more than ``day_lines`` lines is one row: their number, total and squared
    deviations, without an ``amount``.
    """
    day = Window.partitionBy("customer_id", "transaction_date").orderBy("transaction_date")
    # One frame order for all, so that Spark computes them in one pass.
    whole = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.count(F.lit(1)).over(whole)
    lines = scoped.select(
        "*",
        n.alias("n"),
        F.sum("amount").over(whole).alias("total"),
        (F.var_pop("amount").over(whole) * n).alias("spread"),
        F.row_number().over(day).alias("_i"),
    )
    busy = F.col("n") > day_lines
    rows = lines.where(~busy | (F.col("_i") == 1)).select(
        "customer_id",
        F.col("transaction_date").alias("day"),
        F.when(busy, F.col("total")).otherwise(F.col("amount")).alias("total"),
        F.when(busy, F.col("n")).otherwise(F.lit(1)).alias("n"),
        F.when(busy, F.col("spread")).otherwise(F.lit(0.0)).alias("spread"),
        F.when(~busy, F.col("amount")).alias("amount"),
    )
    # The total only fixes the order of additions.
    return rows.repartition("customer_id").sortWithinPartitions("customer_id", "day", "total")


def _period_statistics(scoped: DataFrame, cutoffs: Sequence[dt.date], history: int, horizon: int, day_lines: int) -> DataFrame:
    """Statistics of every (customer, cutoff) with history: history, 30/60/90-day periods, gaps, future.

    Each customer's purchases are read once for all cutoffs, so the lines are not copied for
    each.  ``median_transaction`` is null where a day has more than ``day_lines`` lines.
    """
    days = [(c - dt.date(1970, 1, 1)).days for c in sorted(set(cutoffs))]

    def statistics(batches):
        for rows in periods.whole_customers(batches):
            yield from periods.period_statistics(rows, days, history, horizon)

    return _customer_purchases(scoped, day_lines).mapInArrow(statistics, periods.PERIOD_SCHEMA)


def _with_hot_medians(feats: DataFrame, scoped: DataFrame, cutoffs: Sequence[dt.date], history: int) -> DataFrame:
    """``feats`` with the missing medians, those of groups with very busy days, from the distributed quantiles."""
    keys = ["customer_id", "snapshot_date"]
    # Few: each has a day of more than MEDIAN_SPLIT_ROWS / history lines.
    hot = [r.customer_id for r in feats.where(F.col("median_transaction").isNull()).select("customer_id").distinct().collect()]
    if not hot:
        return feats
    lines = tag_cutoffs(scoped.where(F.col("customer_id").isin(hot)), cutoffs, history, 0)
    medians = exact_quantiles(lines, keys, "amount", [0.5]).select(*keys, F.col("q0").alias("_hot_median"))
    return feats.join(bounded_broadcast(medians), keys, "left").withColumn(
        "median_transaction", F.coalesce("median_transaction", "_hot_median")
    ).drop("_hot_median")


def _last_date(feats: DataFrame, tx: DataFrame, needed: dt.date) -> dt.date | None:
    """The last purchase date, or any date from ``needed`` on if there are such purchases."""
    last = feats.agg(F.max("_last_day")).first()[0]
    if last is None or last >= needed:
        return last
    later = tx.where(F.col("transaction_date") > F.lit(last)).agg(F.max("transaction_date")).first()[0]
    return later or last


def training_snapshots(
    tx: DataFrame,
    cutoffs: Sequence[dt.date],
    history: int = HISTORY_DAYS,
    horizon: int = HORIZON_DAYS,
    median_split_rows: int = MEDIAN_SPLIT_ROWS,
) -> DataFrame:
    """Feature snapshots at every cutoff, keyed by ``(customer_id, snapshot_date)``.

    Equal to computing each cutoff on its own and stacking the results; RFM
    quintiles are ranked within each cutoff over every customer with history,
    before the activity filter keeps customers with recency below the horizon.
    """
    lo, hi = min(cutoffs) - dt.timedelta(days=history), max(cutoffs) + dt.timedelta(days=horizon)
    c, d = F.col("snapshot_date"), F.col("transaction_date")
    # The bounds are literals so the scan can skip files and row groups.
    scoped = tx.where((d >= F.lit(lo)) & (d < F.lit(hi))).select("customer_id", "transaction_date", "amount")
    # Stored once: the ranks and the features both start from these rows.
    feats = stored(_period_statistics(scoped, cutoffs, history, horizon, median_split_rows // history))
    last_date = _last_date(feats, tx, hi - dt.timedelta(days=1))
    feats = _with_hot_medians(feats, scoped, cutoffs, history).withColumns(
        {
            "recency": F.datediff(c, "last_purchase"),
            "customer_age_days": F.datediff(c, "first_purchase"),
            "active_duration": F.datediff("last_purchase", "first_purchase"),
        }
    )
    feats = with_rank_quintiles(
        feats,
        ["snapshot_date"],
        {"_rb": "recency", "F_score": "frequency", "M_score": "monetary"},
    ).where(F.col("recency") < horizon)

    f = F.col
    z = F.lit(0.0)
    age1 = f("customer_age_days") + 1
    r30_avg = F.when(f("recent_30d_frequency") > 0, f("recent_30d_amount") / f("recent_30d_frequency")).otherwise(z)
    p30_avg = F.when(f("previous_30d_frequency") > 0, f("previous_30d_amount") / f("previous_30d_frequency")).otherwise(z)
    feats = feats.withColumns(
        {
            "avg_transaction": f("monetary"),
            "recent_30d_avg": r30_avg,
            "previous_30d_avg": p30_avg,
            "R_score": (F.lit(6) - f("_rb")).cast("int"),
        }
    )
    feats = feats.withColumns(
        {
            "purchase_frequency_rate": ieee_div("frequency", age1),
            "avg_days_between_purchases": F.greatest(
                z, ieee_div("active_duration", f("frequency") - 1 + F.lit(EPS))
            ),
            "cv_spending": ieee_div("std_transaction", f("monetary") + F.lit(EPS)),
            "spending_per_day": ieee_div("total_spent", age1),
            "frequency_trend": (f("recent_30d_frequency") - f("previous_30d_frequency")).cast("bigint"),
            "amount_trend": f("recent_30d_amount") - f("previous_30d_amount"),
            "frequency_trend_ratio": ieee_div("recent_30d_frequency", f("previous_30d_frequency") + 1),
            "amount_trend_ratio": ieee_div("recent_30d_amount", f("previous_30d_amount") + 1),
            "no_activity_30d": (f("recent_30d_frequency") == 0).cast("int"),
            "no_activity_60d": ((f("recent_30d_frequency") == 0) & (f("previous_30d_frequency") == 0)).cast("int"),
            "cv_interval": ieee_div("std_interval", f("mean_interval") + F.lit(EPS)),
            "recency_vs_mean_interval": ieee_div("recency", f("mean_interval") + F.lit(EPS)),
            "RFM_score": (f("R_score") + f("F_score") + f("M_score")).cast("int"),
            "recency_to_tenure_ratio": ieee_div("recency", age1),
            "recent_frequency_ratio": ieee_div("recent_30d_frequency", f("frequency") + 1),
            "recent_amount_ratio": ieee_div("recent_30d_amount", f("total_spent") + 1),
            "recent_avg_vs_overall": ieee_div("recent_30d_avg", f("monetary") + 1),
        }
    )
    feats = feats.withColumns(
        {
            "is_frequency_declining": (f("frequency_trend") < 0).cast("int"),
            "is_amount_declining": (f("amount_trend") < 0).cast("int"),
            "is_declining": ((f("frequency_trend") < 0) | (f("amount_trend") < 0)).cast("int"),
            "is_high_value": is_high_value("RFM_score"),
            "RFM_score_normalized": (f("RFM_score") - 3) / F.lit(12.0),
            "segment": rfm_segment("R_score", "F_score"),
            "label": (~f("_returns")).cast("int"),
        }
    )
    feats = feats.withColumns(
        {
            "is_at_risk": is_at_risk("segment"),
            "churn_label": F.when(f("label") == 1, F.lit("Churned")).otherwise(F.lit("Retained")),
            "label_complete": F.date_add(c, horizon - 1) <= F.lit(last_date).cast("date"),
        }
    )
    types = {
        "recency": "int",
        "frequency": "bigint",
        "customer_age_days": "int",
        "active_duration": "int",
        "recent_30d_frequency": "bigint",
        "previous_30d_frequency": "bigint",
        "last_90d_frequency": "bigint",
        "frequency_trend": "bigint",
        "R_score": "int",
        "F_score": "int",
        "M_score": "int",
        "RFM_score": "int",
    }
    cols = []
    for name in SNAPSHOT_COLUMNS:
        col = f(name)
        if name in types:
            col = col.cast(types[name])
        elif name in FEATURE_COLUMNS and name not in (
            "is_frequency_declining",
            "is_amount_declining",
            "is_declining",
            "no_activity_30d",
            "no_activity_60d",
            "is_high_value",
            "is_at_risk",
        ):
            col = col.cast("double")
        cols.append(col.alias(name))
    return feats.select(*cols)


def feature_snapshot(
    tx: DataFrame, obs: dt.date, history: int = HISTORY_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Snapshot of customers active at ``obs`` (recency below the horizon)."""
    return training_snapshots(tx, [obs], history, horizon)


def temporal_split(
    train: DataFrame,
    test: DataFrame,
    train_cutoffs: Sequence[dt.date],
    test_cutoff: dt.date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Rows, customers and churn rate per split, and whether training labels reach the test cutoff."""
    spark = train.sparkSession
    label_end = max(train_cutoffs) + dt.timedelta(days=horizon - 1)
    meta = spark.createDataFrame(
        [
            ("train", len(set(train_cutoffs)), min(train_cutoffs), max(train_cutoffs), label_end, label_end >= test_cutoff),
            ("test", 1, test_cutoff, test_cutoff, test_cutoff + dt.timedelta(days=horizon - 1), False),
        ],
        "split string, n_cutoffs int, first_cutoff date, last_cutoff date, label_end date, overlaps_test boolean",
    )
    stats = (
        train.withColumn("split", F.lit("train"))
        .unionByName(test.withColumn("split", F.lit("test")))
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg("label").alias("churn_rate"),
        )
    )
    return meta.join(stats, "split", "left").select(
        "split",
        "n_cutoffs",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        "churn_rate",
        "first_cutoff",
        "last_cutoff",
        "label_end",
        "overlaps_test",
    )
