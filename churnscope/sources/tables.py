"""Readers, validation and lookups for the four input tables.

``shoppers`` is the customer master export, ``purchases`` the raw purchase
log, ``score_requests`` the log of scoring-service calls and ``model_params``
a small table of pinned model parameters.  Schemas are declared, never
inferred.  The cleaning rules live here once so every job reads the same
"customer master" and "valid purchases".
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SHOPPERS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("signup_date", DateType()),
        StructField("true_lifetime_days", IntegerType()),
        StructField("last_purchase_date", DateType()),
    ]
)

PURCHASES_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("transaction_date", DateType()),
        StructField("amount", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

SCORE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("endpoint", StringType()),
        StructField("customer_id", StringType()),
        StructField("horizon_days", IntegerType()),
        StructField("method", StringType()),
        StructField("horizon_months", IntegerType()),
        StructField("top_k", IntegerType()),
        StructField("strategy", StringType()),
    ]
)

MODEL_PARAMS_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("param", StringType()),
        StructField("value", DoubleType()),
    ]
)

SCHEMAS = {
    "shoppers": SHOPPERS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "model_params": MODEL_PARAMS_SCHEMA,
}

# Dates before this day are default values of the source system, not purchases.
EARLIEST_VALID_DATE = dt.date(2000, 1, 1)
PURCHASE_COLUMNS = ["customer_id", "transaction_date", "amount", "loaded_at"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


# --------------------------------------------------------------------------- purchases


def purchase_defects(df: DataFrame) -> list[tuple[str, Column]]:
    """Each defect that makes a purchase line invalid, with its reason."""
    return [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_transaction_date", F.col("transaction_date").isNull()),
        ("null_amount", F.col("amount").isNull() | F.isnan("amount")),
        (
            "date_before_2000",
            F.col("transaction_date") < F.lit(EARLIEST_VALID_DATE),
        ),
    ]


def is_valid_purchase() -> Column:
    return (
        F.col("customer_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("amount").isNotNull()
        & ~F.isnan("amount")
        & (F.col("transaction_date") >= F.lit(EARLIEST_VALID_DATE))
    )


def invalid_reason() -> Column:
    """Every defect of the row, joined with ';' (null for a valid row)."""
    parts = [F.when(cond, F.lit(name)) for name, cond in purchase_defects(None)]
    return F.nullif(F.concat_ws(";", *parts), F.lit(""))


def valid_purchases(raw: DataFrame) -> DataFrame:
    """Valid purchase lines: defects removed and replayed copies kept once.

    Replays are rows equal in all four columns; same-day repeat purchases differ
    in ``loaded_at`` and are kept.  The de-duplication shuffles on customer and
    day: a hot customer is spread over many tasks, and daily sums per customer
    need no further shuffle.
    """
    # Copies are rare, so a map-side partial aggregation would not shrink the
    # data; shuffling first lets the de-duplication run in
    # every reduce task instead of in the scan tasks.
    return (
        raw.where(is_valid_purchase())
        .select(*PURCHASE_COLUMNS)
        .repartition("customer_id", "transaction_date")
        .dropDuplicates()
    )


def quarantined_purchases(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


@dataclass
class PurchaseLoad:
    valid: DataFrame
    quarantine: DataFrame


def load_purchases(raw: DataFrame) -> PurchaseLoad:
    return PurchaseLoad(valid_purchases(raw), quarantined_purchases(raw))


def write_purchase_table(valid: DataFrame, path: str) -> None:
    """Write valid purchases partitioned by transaction month (``yyyy-MM``).

    Rows are gathered by month, and large months are split over several tasks.
    """
    (
        valid.withColumn("month", F.date_format("transaction_date", "yyyy-MM"))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )


def read_purchase_table(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(StructType(PURCHASES_SCHEMA.fields + [StructField("month", StringType())]))
        .parquet(path)
        .select(*PURCHASE_COLUMNS)
    )


# --------------------------------------------------------------------------- shoppers


def _master_order_key() -> Column:
    """Preference among conflicting rows of one id, smallest first.

    Earliest signup_date, then largest true_lifetime_days, then earliest
    last_purchase_date, with nulls last at each step.
    """
    return F.struct(
        F.col("signup_date").isNull().alias("k1"),
        F.col("signup_date").alias("k2"),
        F.col("true_lifetime_days").isNull().alias("k3"),
        (-F.col("true_lifetime_days")).alias("k4"),
        F.col("last_purchase_date").isNull().alias("k5"),
        F.col("last_purchase_date").alias("k6"),
    )


def customer_master(raw: DataFrame) -> DataFrame:
    """One row per exact customer_id, resolving repeated and conflicting rows."""
    distinct_rows = raw.select(*SHOPPERS_SCHEMA.fieldNames()).dropDuplicates()
    picked = distinct_rows.groupBy("customer_id").agg(
        F.min(
            F.struct(
                _master_order_key().alias("key"),
                F.struct("signup_date", "true_lifetime_days", "last_purchase_date").alias("row"),
            )
        ).alias("best")
    )
    return picked.select(
        "customer_id",
        F.col("best.row.signup_date").alias("signup_date"),
        F.col("best.row.true_lifetime_days").alias("true_lifetime_days"),
        F.col("best.row.last_purchase_date").alias("last_purchase_date"),
    )


def conflicting_ids(raw: DataFrame) -> DataFrame:
    """Ids with more than one distinct row, with their raw and distinct row counts."""
    return (
        raw.groupBy("customer_id", "signup_date", "true_lifetime_days", "last_purchase_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum("copies").alias("rows"),
        )
        .where(F.col("distinct_rows") > 1)
    )


@dataclass
class ShopperLoad:
    master: DataFrame
    quarantine: DataFrame
    conflicts: DataFrame


def load_shoppers(raw: DataFrame) -> ShopperLoad:
    master = customer_master(raw)
    quarantine = master.where(F.col("signup_date").isNull()).withColumn(
        "reason", F.lit("null signup_date")
    )
    return ShopperLoad(master, quarantine, conflicting_ids(raw))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# --------------------------------------------------------------------------- quality report


def input_quality_report(raw_purchases: DataFrame, raw_shoppers: DataFrame) -> DataFrame:
    """Defect counts by table and reason, zero counts included."""
    spark = raw_purchases.sparkSession
    defects = purchase_defects(raw_purchases)
    p_counts = raw_purchases.agg(
        *[F.count_if(cond).alias(name) for name, cond in defects],
        F.count_if(is_valid_purchase()).alias("_valid_rows"),
    )
    master = customer_master(raw_shoppers)
    valid = valid_purchases(raw_purchases)
    v_counts = valid.agg(
        F.count(F.lit(1)).alias("_distinct_valid"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"),
    )
    unknown = valid.join(master.select("customer_id"), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_customer")
    )
    purchases_row = p_counts.crossJoin(v_counts).crossJoin(unknown).select(
        *[F.col(name) for name, _ in defects],
        (F.col("_valid_rows") - F.col("_distinct_valid")).alias("replayed_row"),
        "negative_amount",
        "zero_amount",
        "unknown_customer",
    )
    s_counts = raw_shoppers.agg(F.count(F.lit(1)).alias("_raw")).crossJoin(
        raw_shoppers.dropDuplicates().agg(F.count(F.lit(1)).alias("_distinct"))
    ).crossJoin(conflicting_ids(raw_shoppers).agg(F.count(F.lit(1)).alias("conflicting_id"))).crossJoin(
        master.agg(
            F.count_if(F.col("signup_date").isNull()).alias("null_signup_date"),
            F.count_if(F.col("true_lifetime_days").isNull()).alias("null_true_lifetime_days"),
        )
    )
    shoppers_row = s_counts.select(
        (F.col("_raw") - F.col("_distinct")).alias("repeated_row"),
        "conflicting_id",
        "null_signup_date",
        "null_true_lifetime_days",
    )

    def long_form(df: DataFrame, table: str) -> DataFrame:
        cols = df.columns
        return df.select(
            F.lit(table).alias("table_name"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("reason"), F.col(c).cast("bigint").alias("rows")) for c in cols])
            ).alias("r"),
        ).select("table_name", "r.reason", "r.rows")

    del spark
    return long_form(purchases_row, "purchases").unionByName(long_form(shoppers_row, "shoppers"))


# --------------------------------------------------------------------------- dates and lookups


def observation_dates(valid: DataFrame, master: DataFrame) -> DataFrame:
    """Date range of each table; the default observation date is the last purchase + 1."""
    p = valid.agg(
        F.min("transaction_date").alias("min_date"), F.max("transaction_date").alias("max_date")
    )
    s = master.agg(F.min("signup_date").alias("min_date"), F.max("signup_date").alias("max_date"))
    obs = p.select(F.date_add("max_date", 1).alias("observation_date"))
    rows = p.withColumn("table_name", F.lit("purchases")).unionByName(
        s.withColumn("table_name", F.lit("shoppers"))
    )
    return rows.crossJoin(obs).select("table_name", "min_date", "max_date", "observation_date")


def customer_lookup(master: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Whether each requested id is a known customer, with its master row.

    Ids compare as exact strings.  Without requested ids the population is the
    whole master.
    """
    cols = ["customer_id", "signup_date", "true_lifetime_days"]
    if requested is None:
        return master.select(
            "customer_id", F.lit(True).alias("exists"), "signup_date", "true_lifetime_days"
        )
    ids = requested.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return ids.join(master.select(*cols).withColumn("_known", F.lit(True)), "customer_id", "left").select(
        "customer_id",
        F.coalesce("_known", F.lit(False)).alias("exists"),
        "signup_date",
        "true_lifetime_days",
    )


def customer_transactions(valid: DataFrame, requested: DataFrame) -> DataFrame:
    """Full purchase history of the requested customers (a semi join on exact ids)."""
    ids = requested.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return valid.join(ids, "customer_id", "left_semi").select(
        "customer_id", "transaction_date", "amount"
    )


def model_params(spark: SparkSession, base_dir: str) -> dict[str, dict[str, float]]:
    """Pinned parameters as ``{model: {param: value}}``.

    The table holds a fixed handful of rows (it does not grow with the data), so
    it is read to the driver and the values become literals in the plans.
    """
    rows = read_table(spark, base_dir, "model_params").dropDuplicates(["model", "param"]).collect()
    out: dict[str, dict[str, float]] = {}
    for r in rows:
        out.setdefault(r["model"], {})[r["param"]] = float(r["value"])
    return out


# --------------------------------------------------------------------------- SQL fragments

VALID_PURCHASES_SQL = """
SELECT DISTINCT customer_id, transaction_date, amount, loaded_at
FROM purchases
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
  AND NOT isnan(amount) AND transaction_date >= DATE '2000-01-01'
"""

CUSTOMER_MASTER_SQL = """
SELECT customer_id, signup_date, true_lifetime_days, last_purchase_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY signup_date ASC NULLS LAST, true_lifetime_days DESC NULLS LAST,
             last_purchase_date ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT customer_id, signup_date, true_lifetime_days, last_purchase_date FROM shoppers)
) WHERE rn = 1
"""


def with_clean_inputs(body: str) -> str:
    """Prefix an oracle query with the ``valid`` and ``master`` views."""
    return f"WITH valid AS ({VALID_PURCHASES_SQL}), master AS ({CUSTOMER_MASTER_SQL}) {body}"


OBSERVATION_DATE_SQL = with_clean_inputs(
    """
SELECT 'purchases' AS table_name, min(transaction_date) AS min_date, max(transaction_date) AS max_date,
       CAST(max(transaction_date) + INTERVAL 1 DAY AS DATE) AS observation_date FROM valid
UNION ALL
SELECT 'shoppers', (SELECT min(signup_date) FROM master), (SELECT max(signup_date) FROM master),
       (SELECT CAST(max(transaction_date) + INTERVAL 1 DAY AS DATE) FROM valid)
"""
)

LOAD_SHOPPERS_SQL = with_clean_inputs("SELECT * FROM master")
LOAD_PURCHASES_SQL = with_clean_inputs("SELECT * FROM valid")

INPUT_QUALITY_REPORT_SQL = with_clean_inputs(
    """
, raw AS (SELECT * FROM purchases),
ok AS (SELECT * FROM raw WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
         AND amount IS NOT NULL AND NOT isnan(amount) AND transaction_date >= DATE '2000-01-01')
SELECT 'purchases' AS table_name, 'null_customer_id' AS reason, (SELECT count(*) FROM raw WHERE customer_id IS NULL) AS rows
UNION ALL SELECT 'purchases', 'null_transaction_date', (SELECT count(*) FROM raw WHERE transaction_date IS NULL)
UNION ALL SELECT 'purchases', 'null_amount', (SELECT count(*) FROM raw WHERE amount IS NULL OR isnan(amount))
UNION ALL SELECT 'purchases', 'date_before_2000', (SELECT count(*) FROM raw WHERE transaction_date < DATE '2000-01-01')
UNION ALL SELECT 'purchases', 'replayed_row', (SELECT count(*) FROM ok) - (SELECT count(*) FROM valid)
UNION ALL SELECT 'purchases', 'negative_amount', (SELECT count(*) FROM valid WHERE amount < 0)
UNION ALL SELECT 'purchases', 'zero_amount', (SELECT count(*) FROM valid WHERE amount = 0)
UNION ALL SELECT 'purchases', 'unknown_customer',
  (SELECT count(*) FROM valid WHERE customer_id NOT IN (SELECT customer_id FROM master))
UNION ALL SELECT 'shoppers', 'repeated_row',
  (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers))
UNION ALL SELECT 'shoppers', 'conflicting_id',
  (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM shoppers)
                         GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 'shoppers', 'null_signup_date', (SELECT count(*) FROM master WHERE signup_date IS NULL)
UNION ALL SELECT 'shoppers', 'null_true_lifetime_days', (SELECT count(*) FROM master WHERE true_lifetime_days IS NULL)
""".replace("\n, raw AS", ", raw AS", 1)
)
