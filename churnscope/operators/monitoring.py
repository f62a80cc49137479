"""Checks on data and models after the fact: drift, late data, and forecasts against what happened."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import bgnbd as formulas
from churnscope.functions import bins
from churnscope.functions.bgnbd import BgNbdParams, GammaGammaParams
from churnscope.functions.columns import P_ALIVE_BANDS, p_alive_band, safe_div, sigmoid
from churnscope.operators import bgnbd
from churnscope.operators.classification import pinned_margin
from churnscope.operators.features import FEATURE_COLUMNS, HISTORY_DAYS, HORIZON_DAYS, tag_cutoffs
from churnscope.operators.ranking import running_totals

# Quantiles that have a bin of their own in the drift report, and about how many rows place them.
BINS = 500
BIN_SAMPLE_ROWS = 50_000


def feature_drift(train: DataFrame, current: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Means of each feature on both sides, and the largest gap between their cumulative distributions.

    ``ks`` is 0 for equal distributions and 1 for separate ones.  Values equal to 11
    significant digits are one value.  A side without rows makes its mean and ``ks`` null.

    All rows are counted in bins, which gives the gap at the end of each bin.  Inside a bin the gap
    can't grow by more than the bin's share of the rows; bins where it could pass the largest one
    found are counted value by value.  Both sides are read several times, so persist them.
    """
    features = list(features)
    sides = train.select(*features, F.lit(0).alias("_side")).unionByName(current.select(*features, F.lit(1).alias("_side")))
    sides = sides.select("_side", *[F.col(c).cast("double").alias(c) for c in features])
    summary = Summarizer.metrics("count", "mean").summary(array_to_vector(F.array(*features))).alias("s")
    about = {r["_side"]: r.s for r in sides.groupBy("_side").agg(summary).collect()}
    sizes = [about[i]["count"] if i in about else 0 for i in (0, 1)]
    means = [about[i]["mean"].tolist() if i in about else [None] * len(features) for i in (0, 1)]
    gaps = _largest_gaps(sides, features, sizes) if all(sizes) else {}
    rows = [(c, *both, gaps.get(c)) for c, *both in zip(features, *means, strict=True)]
    return train.sparkSession.createDataFrame(rows, "feature string, train_mean double, current_mean double, ks double")


def _largest_gaps(sides: DataFrame, features: list[str], sizes: list[int]) -> dict[str, float]:
    """The largest gap of each feature between the distributions of ``_side`` 0 and 1, which have ``sizes`` rows."""
    # A sample places the bins, which decide the speed alone: every row is counted.
    sample = sides.sample(min(1.0, BIN_SAMPLE_ROWS / sum(sizes)), seed=1)
    quantiles = sample.approxQuantile(features, [i / BINS for i in range(BINS + 1)], 0.2 / BINS)
    starts = {c: bins.bin_starts(q) for c, q in zip(features, quantiles, strict=True)}
    counts = sides.mapInPandas(bins.bin_counts(starts, "_side"), "feature string, bin int, n0 long, n1 long")
    # At most 2 * BINS + 3 rows for each feature.
    counts = counts.groupBy("feature", "bin").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas()
    largest, chosen, before = {}, {}, []
    for c, found in counts.sort_values("bin").groupby("feature"):
        number, upto = found["bin"].to_numpy(), found[["n0", "n1"]].to_numpy().cumsum(axis=0)
        start = upto - found[["n0", "n1"]].to_numpy()
        (a, b), (a0, b0) = (upto / sizes).T, (start / sizes).T
        largest[c] = float(np.abs(a - b).max())
        # Bins with odd numbers hold one value.
        unsure = (np.maximum(a - b0, b - a0) > largest[c]) & (number % 2 == 0)
        if unsure.any():
            chosen[c] = number[unsure]
            before += [(c, int(k), int(n0), int(n1)) for k, (n0, n1) in zip(number[unsure], start[unsure], strict=True)]
    if not chosen:
        return largest
    values = sides.select("_side", *chosen).mapInPandas(
        bins.values_in_bins(starts, chosen, "_side"), "feature string, bin int, value double, n0 long, n1 long"
    )
    values = values.groupBy("feature", "bin", "value").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    ranked = running_totals(values, ["feature", "bin"], ["value"], ["n0", "n1"])
    earlier = sides.sparkSession.createDataFrame(before, "feature string, bin int, _before0 long, _before1 long")
    shares = [(F.col(f"_before{i}") + F.col(f"_cum_n{i}")) / F.lit(sizes[i]) for i in (0, 1)]
    inside = ranked.join(F.broadcast(earlier), ["feature", "bin"]).groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("gap"))
    return largest | {r.feature: max(r.gap, largest[r.feature]) for r in inside.collect()}


def late_arrival_restatement(
    tx: DataFrame, churn_logit: dict[str, float], cutoffs: Sequence[dt.date], history: int = HISTORY_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Active customers and their churn scores at each cutoff, as known on that day and as known now.

    Known on the day are the purchases loaded by its end.  Both views come from the same
    aggregation: one row per customer and cutoff.  The score may use ``recency`` and
    ``recent_30d_frequency``.
    """
    if unknown := set(churn_logit) - {"intercept", "recency", "recent_30d_frequency"}:
        raise ValueError(f"the score needs features that are not kept here: {sorted(unknown)}")
    known = F.to_date("loaded_at") <= F.col("snapshot_date")
    before = F.col("_days_before")
    customers = (
        tag_cutoffs(tx, cutoffs, history, 0, keep=["loaded_at"])
        .groupBy("snapshot_date", "customer_id")
        .agg(
            F.min(before).alias("final_recency"),
            F.min(F.when(known, before)).alias("known_recency"),
            F.count_if(before <= 30).alias("final_recent_30d_frequency"),
            F.count_if(known & (before <= 30)).alias("known_recent_30d_frequency"),
            F.count_if(~known).alias("late_rows"),
            F.sum(F.when(~known, F.col("amount"))).alias("late_amount"),
        )
    )
    was_active = F.coalesce(F.col("known_recency") < horizon, F.lit(False))
    is_active = F.col("final_recency") < horizon
    churn = {side: sigmoid(pinned_margin(churn_logit, f"{side}_")) for side in ("known", "final")}
    found = customers.groupBy("snapshot_date").agg(
        F.sum("late_rows").alias("late_rows"),
        F.sum("late_amount").alias("late_amount"),
        F.count_if(was_active).alias("active_known"),
        F.count_if(is_active).alias("active_final"),
        F.count_if(is_active & ~was_active).alias("missed_customers"),
        F.count_if(was_active & is_active & (F.col("known_recency") != F.col("final_recency"))).alias("recency_changed"),
        *[F.avg(F.when(was_active & is_active, p)).alias(f"mean_churn_{side}") for side, p in churn.items()],
    )
    days = tx.sparkSession.createDataFrame([(c,) for c in sorted(set(cutoffs))], "snapshot_date date")
    counts = ["late_rows", "late_amount", "active_known", "active_final", "missed_customers", "recency_changed"]
    return days.join(found, "snapshot_date", "left").fillna(0, counts)


def value_forecast_backtest(tx: DataFrame, cutoff: dt.date, bg: BgNbdParams, gg: GammaGammaParams, days: int = 60) -> DataFrame:
    """Purchases and spend forecast at ``cutoff`` for the next ``days``, beside what followed, by band of P(alive).

    Only purchases before the cutoff enter a forecast; customers who first bought later are
    left out.  Refunds count as purchases and lower the spend.
    """
    end = cutoff + dt.timedelta(days=days)
    within = (F.col("transaction_date") >= F.lit(cutoff)) & (F.col("transaction_date") < F.lit(end))
    later = tx.where(within).groupBy("customer_id").agg(F.count("*").alias("_bought"), F.sum("amount").alias("_spent"))
    buyers = bgnbd.with_p_alive(bgnbd.purchase_summary_rows(tx, cutoff), bg)
    buyers = bgnbd.expected_purchase_grid(buyers, bg, [float(days)]).join(later, "customer_id", "left")
    purchases = F.col("p_alive") * F.col("_g")[0]
    spend = purchases * formulas.expected_avg_spend(gg, F.col("frequency"), F.col("monetary_value"))
    rows = buyers.select(
        F.explode(F.array(p_alive_band("p_alive"), F.lit("ALL"))).alias("band"),
        purchases.alias("_purchases"), spend.alias("_spend"), "_bought", "_spent",
    )
    found = rows.groupBy("band").agg(
        F.count("*").alias("customers"),
        F.sum("_purchases").alias("forecast_purchases"),
        F.sum("_bought").alias("actual_purchases"),
        F.sum("_spend").alias("forecast_spend"),
        F.sum("_spent").alias("actual_spend"),
    )
    bands = tx.sparkSession.createDataFrame([(b,) for b in [*P_ALIVE_BANDS, "ALL"]], "band string")
    found = bands.join(found, "band", "left").fillna(0)
    return found.withColumn("spend_error_pct", 100 * safe_div(F.col("forecast_spend") - F.col("actual_spend"), "actual_spend"))
