"""Runnable jobs: each takes a session and a folder of input tables.

Every function here reads ``shoppers``, ``purchases``, ``score_requests``
and ``model_params`` from ``base_dir`` (``<base_dir>/<name>.parquet``), runs
one piece of the churn and lifetime-value analysis with the documented
defaults, and returns the result as a DataFrame.  Jobs that write tables write
them under a fresh folder on shared storage (see
:func:`churnscope.session.output_root`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import churn, cohorts, features, profiling, rfm, survival
from churnscope.plans import inputs
from churnscope.plans.inputs import OBS, OBS_EXPLORE
from churnscope.session import output_root
from churnscope.sources import deliveries, tables

# --------------------------------------------------------------------------- sources


def load_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean customer master, written with its quarantine and conflict report."""
    load = tables.load_shoppers(inputs.raw(spark, base_dir, "shoppers"))
    out = output_root(spark)
    tables.write_table(load.master, f"{out}/customer_master")
    tables.write_table(load.quarantine, f"{out}/customer_quarantine")
    tables.write_table(load.conflicts, f"{out}/customer_conflicts")
    return spark.read.schema(tables.SHOPPERS_SCHEMA).parquet(f"{out}/customer_master")


def load_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid purchases written partitioned by month; invalid rows quarantined."""
    load = tables.load_purchases(inputs.raw(spark, base_dir, "purchases"))
    out = output_root(spark)
    tables.write_purchase_table(load.valid, f"{out}/purchases")
    tables.write_table(load.quarantine, f"{out}/purchase_quarantine")
    return tables.read_purchase_table(spark, f"{out}/purchases")


def csv_delivery_import(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Valid purchases of a CSV delivery with their buyers' master data; rejected lines are written.

    ``delivery_dir`` holds ``purchases.csv`` and ``shoppers.csv``.
    """
    load = deliveries.load_purchases(spark, f"{delivery_dir}/purchases.csv")
    shoppers = deliveries.load_shoppers(spark, f"{delivery_dir}/shoppers.csv")
    out = output_root(spark)
    tables.write_table(load.quarantine, f"{out}/purchase_quarantine")
    tables.write_table(shoppers.quarantine, f"{out}/customer_quarantine")
    about = shoppers.master.select("customer_id", "signup_date", "true_lifetime_days")
    return load.valid.join(about, "customer_id", "left")


def input_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.input_quality_report(
        inputs.raw(spark, base_dir, "purchases"), inputs.raw(spark, base_dir, "shoppers")
    )


def observation_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.observation_dates(inputs.purchases(spark, base_dir), inputs.master(spark, base_dir))


# --------------------------------------------------------------------------- profiling


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_profile(
        {
            "purchases": inputs.raw(spark, base_dir, "purchases"),
            "shoppers": inputs.raw(spark, base_dir, "shoppers"),
        }
    )


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.numeric_summary(
        [
            ("purchases", "amount", inputs.purchases(spark, base_dir)),
            ("shoppers", "true_lifetime_days", inputs.master(spark, base_dir)),
        ]
    )


def _gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.purchase_intervals(inputs.purchases(spark, base_dir))


def _gap_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.interval_counts(inputs.purchases(spark, base_dir))


def percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.percentiles(
        [("gap", _gap_counts(spark, base_dir), True), ("amount", inputs.purchases(spark, base_dir), False)]
    )


def approx_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_percentiles(
        [("gap", _gaps(spark, base_dir)), ("amount", inputs.purchases(spark, base_dir))]
    )


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.histogram(inputs.purchases(spark, base_dir), "amount", 50)


def threshold_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.threshold_coverage(
        [
            ("gap", _gap_counts(spark, base_dir), "gap", (30, 45, 60, 90)),
            ("true_lifetime_days", inputs.master(spark, base_dir), "true_lifetime_days", (30, 60, 90, 180)),
        ]
    )


def ecdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.ecdf(_gap_counts(spark, base_dir), "gap")


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.customer_activity(inputs.purchases(spark, base_dir), inputs.master(spark, base_dir), OBS_EXPLORE)


def correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.correlations(
        _activity(spark, base_dir),
        [
            ("recency", "true_lifetime_days"),
            ("frequency", "true_lifetime_days"),
            ("total_amount", "true_lifetime_days"),
        ],
    )


def value_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.value_distribution(_rfm_segments(spark, base_dir), "segment")


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    act = _activity(spark, base_dir).withColumn("lifetime_group", churn.lifetime_group())
    return profiling.box_stats(act, "lifetime_group", ["recency", "total_amount"])


def monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.monthly_activity(inputs.purchases(spark, base_dir))


def approx_monthly_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_monthly_buyers(inputs.purchases(spark, base_dir))


# --------------------------------------------------------------------------- churn definition


def customer_tx_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.customer_tx_stats(inputs.purchases(spark, base_dir), OBS_EXPLORE)


def customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _activity(spark, base_dir)


def purchase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gaps(spark, base_dir)


def interval_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.interval_summary(_gap_counts(spark, base_dir))


def _labels(spark: SparkSession, base_dir: str, obs=OBS_EXPLORE) -> DataFrame:
    return churn.inactivity_labels(churn.customer_tx_stats(inputs.purchases(spark, base_dir), obs))


def inactivity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return _labels(spark, base_dir)


def churn_rate_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churn_rate_by_window(_labels(spark, base_dir))


def true_churn_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.true_churn_status(inputs.master(spark, base_dir), OBS_EXPLORE)


def churn_window_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churn_window_validation(
        _labels(spark, base_dir), churn.true_churn_status(inputs.master(spark, base_dir), OBS_EXPLORE)
    )


def lifetime_group_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.lifetime_group_profile(_activity(spark, base_dir))


def _labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.labeled_customers(inputs.purchases(spark, base_dir), inputs.master(spark, base_dir), OBS_EXPLORE, 30)


def churned_vs_active(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churned_vs_active(_labeled(spark, base_dir))


def labeled_customer_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the labelled export as CSV with a header, read it back and verify it."""
    from churnscope.sources.exports import write_and_verify_csv

    labeled = _labeled(spark, base_dir)
    return write_and_verify_csv(labeled, f"{output_root(spark)}/labeled_customers")


# --------------------------------------------------------------------------- RFM


def _rfm(spark: SparkSession, base_dir: str):
    return rfm.rfm_metrics(inputs.purchases(spark, base_dir), OBS)


def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rfm(spark, base_dir)


def rfm_rank_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.rfm_rank_scores(_rfm(spark, base_dir))


def rfm_value_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.rfm_value_scores(_rfm(spark, base_dir))


def rfm_threshold_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    from churnscope.operators import bgnbd

    rows = bgnbd.purchase_summary_rows(inputs.purchases(spark, base_dir), OBS)
    return rfm.rfm_threshold_scores(
        rows.select(
            "customer_id",
            F.col("days_since_last").alias("recency"),
            F.col("frequency").alias("repeats"),
            F.col("monetary_value").alias("monetary"),
        )
    )


def _rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm.rfm_value_scores(_rfm(spark, base_dir)))


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rfm_segments(spark, base_dir)


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.segment_summary(_rfm_segments(spark, base_dir), _rfm(spark, base_dir))


def churn_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.churn_by_segment(_rfm_segments(spark, base_dir), _labels(spark, base_dir, OBS))


def churn_by_rfm_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.churn_by_rfm_score(_rfm_segments(spark, base_dir), _labels(spark, base_dir, OBS))


# --------------------------------------------------------------------------- snapshots


def history_future_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.history_future_split(inputs.purchases(spark, base_dir), OBS)


def feature_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_snapshot(inputs.purchases(spark, base_dir), OBS)


def training_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stacked snapshots at the monthly training cutoffs, persisted for the model fits."""
    from pyspark import StorageLevel

    snaps = features.training_snapshots(inputs.purchases(spark, base_dir), features.TRAIN_CUTOFFS)
    return snaps.persist(StorageLevel.MEMORY_AND_DISK)


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = inputs.purchases(spark, base_dir)
    train = features.training_snapshots(tx, features.TRAIN_CUTOFFS)
    test = features.feature_snapshot(tx, features.TEST_CUTOFF)
    return features.temporal_split(train, test, features.TRAIN_CUTOFFS, features.TEST_CUTOFF)


def active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = features.feature_snapshot(inputs.purchases(spark, base_dir), OBS)
    m = inputs.master(spark, base_dir).select("customer_id")
    flags = snap.select("customer_id", F.lit(True).alias("_a"))
    return m.join(flags, "customer_id", "left").select(
        "customer_id", F.coalesce("_a", F.lit(False)).alias("is_active")
    )


# --------------------------------------------------------------------------- month to month


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_retention(inputs.master(spark, base_dir), inputs.purchases(spark, base_dir))


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between segments over all month ends, to see which segments feed churn."""
    snaps = features.training_snapshots(inputs.purchases(spark, base_dir), features.MONTH_ENDS)
    return cohorts.segment_migration(snaps, features.MONTH_ENDS)


def customer_base_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.customer_base_movement(inputs.purchases(spark, base_dir))


def customer_action_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recommended contact lists, written as one folder per action."""
    lists = cohorts.customer_action_lists(rfm.rfm_value_scores(_rfm(spark, base_dir)))
    path = f"{output_root(spark)}/action_lists"
    tables.write_table(lists, path, partition_by=["action"])
    return spark.read.parquet(path).select(lists.columns)


def lifetime_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return survival.lifetime_curve(inputs.master(spark, base_dir), inputs.purchases(spark, base_dir), OBS)
