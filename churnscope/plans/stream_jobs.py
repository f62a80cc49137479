"""Streaming jobs over the purchase log, run until the available input is consumed.

Each job streams ``<base_dir>/purchases.parquet`` in arrival order with
``availableNow``, keeps its progress under a fresh output folder, and returns
the table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import scoring
from churnscope.plans import inputs
from churnscope.plans.inputs import OBS
from churnscope.plans.model_jobs import pinned_models
from churnscope.session import output_root
from churnscope.streaming import purchases as streams


def incremental_purchase_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    root = output_root(spark)
    streams.ingest_purchases(
        spark,
        streams.table_glob(base_dir, "purchases"),
        f"{root}/purchases",
        f"{root}/purchase_quarantine",
        f"{root}/_progress",
    )
    return streams.read_ingested(spark, f"{root}/purchases")


def streaming_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    root = output_root(spark)
    streams.monthly_activity_stream(spark, streams.table_glob(base_dir, "purchases"), f"{root}/monthly", f"{root}/_progress")
    return streams.read_monthly_activity(spark, f"{root}/monthly")


def score_all_customers(spark: SparkSession, base_dir: str):
    """A function from the purchases received so far to the rounded score table."""
    master = inputs.master(spark, base_dir).cache()

    def score(purchases: DataFrame) -> DataFrame:
        models = pinned_models(spark, base_dir, purchases, master)
        frame = scoring.scoring_frame(purchases, master, OBS)
        return scoring.rounded_scores(scoring.batch_scores(frame, models))

    return score


def streaming_score_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    root = output_root(spark)
    streams.score_refresh_stream(
        spark,
        streams.table_glob(base_dir, "purchases"),
        f"{root}/refresh",
        f"{root}/_progress",
        score_all_customers(spark, base_dir),
    )
    return streams.read_latest_scores(spark, f"{root}/refresh")


def inactivity_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    root = output_root(spark)
    streams.inactivity_alert_stream(spark, streams.table_glob(base_dir, "purchases"), f"{root}/inactivity", f"{root}/_progress")
    return streams.read_alerts(spark, f"{root}/inactivity")
