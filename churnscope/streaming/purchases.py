"""Structured Streaming over the purchase log.

Files may arrive in any order.  Invalid rows go to a quarantine table.  Valid rows
are stored once: each micro-batch drops its own repeats and the rows that an earlier
batch stored.  A row is never dropped for being late.

What a batch writes goes to tables of one folder per batch (``BatchTable``), so a
restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from churnscope.sources.tables import (
    PURCHASE_COLUMNS,
    PURCHASES_SCHEMA,
    invalid_reason,
    is_valid_purchase,
)

STORED_PURCHASES = StructType([*PURCHASES_SCHEMA.fields, StructField("month", StringType())])
BUYERS = StructType([StructField("customer_id", StringType()), StructField("month", StringType())])


#: So many batches of a table are merged into one folder once they are complete.
MERGED_BATCHES = 50


class BatchTable:
    """A Parquet table that grows by one folder per micro-batch.

    Each attempt at a batch writes a folder of its own, and the first complete one
    counts.  A batch that runs again after a failure finds its finished output or
    writes it anew; nothing is overwritten.

    Every ``MERGED_BATCHES`` batches are also written together, once, as ``batch=-n`` for those
    before batch n, and are read from there.  So a long-running stream reads few large files.
    The separate folders stay until someone clears them away.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None, merges: bool = True):
        self.spark, self.path, self.schema, self.merges = spark, path, schema, merges

    def folders(self) -> dict[int, str]:
        """The folder of each complete batch."""
        context = self.spark.sparkContext
        marks = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*/attempt=*/_SUCCESS")
        found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks)
        out: dict[int, str] = {}
        for folder in sorted(mark.getPath().getParent().toString() for mark in found or []):
            out.setdefault(int(folder.rsplit("/batch=", 1)[1].split("/")[0]), folder)
        return out

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before one."""
        folders = self.folders()
        merged = {-n: folder for n, folder in folders.items() if n < 0 and (before is None or -n <= before)}
        within = {batch for n in merged for batch in range(n - MERGED_BATCHES, n)}
        single = [folder for batch, folder in folders.items() if 0 <= batch and batch not in within and (before is None or batch < before)]
        return self._load([*merged.values(), *single])

    def latest(self) -> DataFrame:
        folders = self.folders()
        return self._load([folders[max(folders)]] if folders else [])

    def write(self, batch: int, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Store the rows of a batch unless that is done, and return them as stored."""
        if batch not in self.folders():
            self._store(batch, rows, partition_by)
        folders, end = self.folders(), batch + 1
        recent = [folders[b] for b in range(end - MERGED_BATCHES, end) if b in folders and b >= 0]
        if self.merges and len(recent) == MERGED_BATCHES and end % MERGED_BATCHES == 0 and -end not in folders:
            self._store(-end, self._load(recent), partition_by)
        return self._load([folders[batch]])

    def _store(self, batch: int, rows: DataFrame, partition_by: tuple[str, ...]) -> None:
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/batch={batch}/attempt={uuid.uuid4().hex}")

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema or StructType())
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(*folders).drop("batch", "attempt")


def table_glob(base_dir: str, name: str) -> str:
    """A glob that matches exactly ``<base_dir>/<name>.parquet`` (file streams need a pattern or folder)."""
    return f"{base_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def purchase_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PURCHASES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def store_new_purchases(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store a batch's valid purchases that no earlier batch brought, and return them.

    A replayed row equals its first copy in all four columns, so only stored rows of the
    batch's months and span of load times are compared.
    """
    stored = BatchTable(batch.sparkSession, path, STORED_PURCHASES)
    rows = batch.where(is_valid_purchase()).select(*PURCHASE_COLUMNS, F.date_format("transaction_date", "yyyy-MM").alias("month"))
    span = rows.agg(F.collect_set("month").alias("months"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).first()
    in_span = F.col("loaded_at").isNull()
    if span["first"] is not None:
        in_span = in_span | F.col("loaded_at").between(*(F.lit(str(span[x])).cast("timestamp_ntz") for x in ("first", "last")))
    seen = stored.read(before=batch_id).where(F.col("month").isin(span["months"]) & in_span).alias("seen")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in PURCHASE_COLUMNS]
    return stored.write(batch_id, rows.dropDuplicates().alias("new").join(seen, same, "left_anti"), "month")


def _run(writer, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_purchases(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append valid, de-duplicated purchases to a table partitioned by batch and month.

    Two queries share the source: valid rows to ``table_path`` (see ``read_ingested``)
    and invalid rows with their reason to ``quarantine_path``, each with its own progress
    under ``checkpoint_path``.  Returns the two streaming queries.
    """
    stream = purchase_stream(spark, source, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        store_new_purchases(batch, batch_id, table_path)

    q1 = _run(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{checkpoint_path}/valid"), available_now)
    bad = stream.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
    q2 = _run(
        bad.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
        .outputMode("append"),
        available_now,
    )
    return q1, q2


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return BatchTable(spark, table_path, STORED_PURCHASES).read().select(*PURCHASE_COLUMNS)


# --------------------------------------------------------------------------- monthly activity


def _monthly_batch(root: str) -> Callable[[DataFrame, int], None]:
    """Per batch: month increments and first-seen (month, buyer) pairs."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = store_new_purchases(batch, batch_id, f"{root}/purchases")
        increments = rows.groupBy("month").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))
        BatchTable(spark, f"{root}/increments").write(batch_id, increments)
        buyers = BatchTable(spark, f"{root}/buyers", BUYERS)
        months = [r["month"] for r in rows.select("month").distinct().collect()]
        seen = buyers.read(before=batch_id).where(F.col("month").isin(months))
        pairs = rows.select("customer_id", "month").distinct()
        buyers.write(batch_id, pairs.join(seen, ["customer_id", "month"], "left_anti"), "month")

    return run


def monthly_activity_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep monthly buyers, purchases and revenue current as purchases arrive.

    Late rows update their own month: increments are kept per batch and summed on
    read, and a buyer counts once per month through the first-seen pairs table.
    """
    stream = purchase_stream(spark, source, max_files_per_trigger)
    return _run(
        stream.writeStream.foreachBatch(_monthly_batch(root)).option("checkpointLocation", checkpoint_path),
        available_now,
    )


def read_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    inc = BatchTable(spark, f"{root}/increments").read().groupBy("month").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    buyers = BatchTable(spark, f"{root}/buyers", BUYERS).read().groupBy("month").agg(F.count(F.lit(1)).alias("buyers"))
    return inc.join(buyers, "month", "left").select(
        "month",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.col("purchases").cast("bigint"),
        "revenue",
    )


# --------------------------------------------------------------------------- score refresh


def _score_batch(root: str, score_all: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_new_purchases(batch, batch_id, f"{root}/purchases")
        so_far = BatchTable(spark, f"{root}/purchases", STORED_PURCHASES).read(before=batch_id + 1)
        BatchTable(spark, f"{root}/scores", merges=False).write(batch_id, score_all(so_far.select(*PURCHASE_COLUMNS)))

    return run


def score_refresh_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint_path: str,
    score_all: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Rescore every customer after each micro-batch of new purchases.

    Recency moves without new events and quintiles depend on the whole
    population, so each batch rescores the whole customer table from all
    purchases received so far; ``score_all`` maps those purchases to scores.
    """
    stream = purchase_stream(spark, source, max_files_per_trigger)
    return _run(
        stream.writeStream.foreachBatch(_score_batch(root, score_all)).option("checkpointLocation", checkpoint_path),
        available_now,
    )


def read_latest_scores(spark: SparkSession, root: str) -> DataFrame:
    return BatchTable(spark, f"{root}/scores").latest()


# --------------------------------------------------------------------------- inactivity alerts

DAYS = StructType([StructField("customer_id", StringType()), StructField("day", DateType())])
ALERTS = StructType([
    StructField("customer_id", StringType()), StructField("last_purchase", DateType()), StructField("alert_date", DateType()),
    StructField("returned_on", DateType()), StructField("withdrawn", BooleanType()), StructField("batch_id", LongType()),
])


def inactivity_alerts(days: DataFrame, latest: dt.date | None, quiet: int = 30) -> DataFrame:
    """An alert for each purchase day without another purchase in the ``quiet + 1`` days after it.

    ``days`` has one row per customer and day with purchases.  Alerts due after ``latest`` are
    not issued yet.
    """
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    found = days.select("customer_id", F.col("day").alias("last_purchase"), F.date_add("day", quiet + 1).alias("alert_date"), following.alias("returned_on"))
    none_since = F.col("returned_on").isNull() | (F.col("returned_on") > F.col("alert_date"))
    return found.where((F.col("alert_date") <= F.lit(latest).cast("date")) & none_since)


def _alert_batch(root: str, quiet: int) -> Callable[[DataFrame, int], None]:
    """Per batch: the alerts that its purchases and the days gone by issue, change or withdraw."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = store_new_purchases(batch, batch_id, f"{root}/purchases")
        table = BatchTable(spark, f"{root}/days", DAYS)
        known = table.read(before=batch_id)
        pairs = rows.select("customer_id", F.col("transaction_date").alias("day")).distinct()
        new = table.write(batch_id, pairs.join(known, ["customer_id", "day"], "left_anti"))
        before = known.agg(F.max("day")).first()[0]
        latest = max((d for d in (before, new.agg(F.max("day")).first()[0]) if d), default=None)
        # Only customers with new days, and days whose alerts weren't due before, can bring changes.
        touched = new.select("customer_id").distinct()
        recent = F.lit(True) if before is None else F.col("day") >= F.lit(before - dt.timedelta(days=quiet))
        waiting = known.where(recent).join(touched, "customer_id", "left_anti")
        history = known.join(touched, "customer_id", "left_semi")
        old = inactivity_alerts(history, before, quiet)
        now = inactivity_alerts(history.union(new).union(waiting), latest, quiet)
        gone = old.join(now, ["customer_id", "last_purchase"], "left_anti").withColumn("withdrawn", F.lit(True))
        changes = now.exceptAll(old).withColumn("withdrawn", F.lit(False)).unionByName(gone)
        BatchTable(spark, f"{root}/alerts", ALERTS).write(batch_id, changes.withColumn("batch_id", F.lit(batch_id).cast("long")))

    return run


def inactivity_alert_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint_path: str,
    quiet: int = 30,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Issue an alert when a customer has bought nothing for more than ``quiet`` days.

    Each batch writes only what changes: new alerts, the day a customer returned, and alerts
    withdrawn because a late purchase disproves them.
    """
    stream = purchase_stream(spark, source, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(_alert_batch(root, quiet)).option("checkpointLocation", checkpoint_path), available_now)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand after the latest batch."""
    state = F.struct("alert_date", "returned_on", "withdrawn")
    latest = BatchTable(spark, f"{root}/alerts", ALERTS).read().groupBy("customer_id", "last_purchase").agg(F.max_by(state, "batch_id").alias("x"))
    return latest.where("NOT x.withdrawn").select("customer_id", "last_purchase", "x.alert_date", "x.returned_on")
