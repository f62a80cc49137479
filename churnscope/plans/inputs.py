"""Cleaned inputs of every job, read from a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from churnscope.sources import tables

# Default observation dates: the day after the last purchase, and the last
# purchase day itself for the exploration reports.
OBS = dt.date(2026, 1, 1)
OBS_EXPLORE = dt.date(2025, 12, 31)
SUMMARY_END = dt.date(2025, 12, 31)


def raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, base_dir, name)


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid purchases: defects removed, replays kept once.

    They are not persisted: each job's date range and columns reach the scan, and the
    whole log never has to fit on the executors.
    """
    return tables.valid_purchases(raw(spark, base_dir, "purchases"))


def master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer master: one row per customer id, persisted because jobs join it several times."""
    return tables.customer_master(raw(spark, base_dir, "shoppers")).persist(StorageLevel.MEMORY_AND_DISK)


def params(spark: SparkSession, base_dir: str) -> dict[str, dict[str, float]]:
    return tables.model_params(spark, base_dir)
