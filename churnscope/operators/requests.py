"""Logged scoring-service requests: validation and bulk answers.

Each logged call is answered by joining it to the batch outputs on one key
(customer id, or the ranking parameters) instead of scoring customers one by
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import sigmoid
from churnscope.operators.classification import pinned_margin
from churnscope.operators.features import HORIZON_DAYS
from churnscope.operators.retention import RANK_STRATEGIES

CUSTOMER_ENDPOINTS = ("score_customer", "predict_churn", "predict_survival", "estimate_clv")
RANK_ENDPOINT = "rank_customers_for_retention"
METHODS = ("bgnbd", "survival")

# Defaults that replace missing request parameters.
DEFAULTS = {"horizon_days": 60, "method": "bgnbd", "horizon_months": 12, "top_k": 100, "strategy": "high_clv_high_churn"}


def request_validation(requests: DataFrame, master: DataFrame) -> DataFrame:
    """One row per request id with effective parameters and a status code.

    422: an invalid parameter of the endpoint, or a customer endpoint without a
    customer id; 404: customer id not in the master (exact match); else 200.
    """
    reqs = requests.dropDuplicates(["request_id"])
    ep = F.col("endpoint")
    hd = F.when(ep == "predict_churn", F.coalesce("horizon_days", F.lit(DEFAULTS["horizon_days"])))
    me = F.when(ep == "estimate_clv", F.coalesce("method", F.lit(DEFAULTS["method"])))
    hm = F.when(ep == "estimate_clv", F.coalesce("horizon_months", F.lit(DEFAULTS["horizon_months"])))
    tk = F.when(ep == RANK_ENDPOINT, F.coalesce("top_k", F.lit(DEFAULTS["top_k"])))
    st = F.when(ep == RANK_ENDPOINT, F.coalesce("strategy", F.lit(DEFAULTS["strategy"])))
    eff = reqs.select(
        "request_id",
        "endpoint",
        "customer_id",
        hd.cast("int").alias("horizon_days"),
        me.alias("method"),
        hm.cast("int").alias("horizon_months"),
        tk.cast("int").alias("top_k"),
        st.alias("strategy"),
    )
    known = master.select("customer_id", F.lit(True).alias("_known"))
    eff = eff.join(known, "customer_id", "left")
    customer_ep = ep.isin(*CUSTOMER_ENDPOINTS)
    invalid = (
        (F.col("horizon_days").isNotNull() & ~F.col("horizon_days").between(1, 365))
        | (F.col("horizon_months").isNotNull() & ~F.col("horizon_months").between(1, 36))
        | (F.col("top_k").isNotNull() & ~F.col("top_k").between(1, 10000))
        | (F.col("method").isNotNull() & ~F.col("method").isin(*METHODS))
        | (F.col("strategy").isNotNull() & ~F.col("strategy").isin(*RANK_STRATEGIES))
        | (customer_ep & F.col("customer_id").isNull())
        | ~(customer_ep | (ep == RANK_ENDPOINT))
    )
    status = (
        F.when(invalid, F.lit(422))
        .when(customer_ep & F.col("_known").isNull(), F.lit(404))
        .otherwise(F.lit(200))
    )
    return eff.select(
        "request_id",
        "endpoint",
        "customer_id",
        status.cast("int").alias("status"),
        "horizon_days",
        "method",
        "horizon_months",
        "top_k",
        "strategy",
    )


def score_request_batch(
    validated: DataFrame,
    scores: DataFrame,
    churn_by_horizon: DataFrame,
    survival: DataFrame,
    clv_by_params: DataFrame,
) -> DataFrame:
    """Answers to valid single-customer requests from the bulk outputs.

    ``churn_by_horizon`` has (customer_id, horizon_days, churn_probability,
    risk_level) for every requested horizon; ``clv_by_params`` has
    (customer_id, method, horizon_months, clv).
    """
    ok = validated.where((F.col("status") == 200) & F.col("endpoint").isin(*CUSTOMER_ENDPOINTS))
    ep = F.col("endpoint")
    j = (
        ok.join(scores.select("customer_id", *[F.col(c).alias(f"sc_{c}") for c in scores.columns if c != "customer_id"]), "customer_id", "left")
        .join(
            churn_by_horizon.select(
                "customer_id", "horizon_days", F.col("churn_probability").alias("pc_p"), F.col("risk_level").alias("pc_r")
            ),
            ["customer_id", "horizon_days"],
            "left",
        )
        .join(survival.select("customer_id", F.col("expected_remaining_lifetime").alias("ps_l")), "customer_id", "left")
        .join(clv_by_params.select("customer_id", "method", "horizon_months", F.col("clv").alias("ec_v")),
              ["customer_id", "method", "horizon_months"], "left")
    )
    sc = ep == "score_customer"
    return j.select(
        "request_id",
        "endpoint",
        "customer_id",
        F.when(sc, F.col("sc_churn_probability")).when(ep == "predict_churn", F.col("pc_p")).alias("churn_probability"),
        F.when(ep == "predict_churn", F.col("pc_r")).alias("risk_level"),
        F.when(sc, F.col("sc_p_alive")).alias("p_alive"),
        F.when(sc, F.col("sc_expected_remaining_lifetime"))
        .when(ep == "predict_survival", F.col("ps_l"))
        .alias("expected_remaining_lifetime"),
        F.when(sc, F.col("sc_clv_bgnbd")).alias("clv_bgnbd"),
        F.when(sc, F.col("sc_clv_survival")).alias("clv_survival"),
        F.when(ep == "estimate_clv", F.col("ec_v")).alias("clv"),
    )


def rank_request_batch(validated: DataFrame, rankings: DataFrame) -> DataFrame:
    """Each valid ranking request joined to the ranking of its parameters.

    ``rankings`` holds (strategy, rank, ...) ranked once per strategy up to the
    largest requested top_k; a request takes the ranks up to its own top_k.
    """
    ok = validated.where((F.col("status") == 200) & (F.col("endpoint") == RANK_ENDPOINT)).select(
        "request_id", "top_k", "strategy"
    )
    j = ok.join(rankings, "strategy", "inner").where(F.col("rank") <= F.col("top_k"))
    return j.select("request_id", "rank", "customer_id", "churn_probability", "clv", "priority_score")


def request_time_scores(requests: DataFrame, tx: DataFrame, churn_logit: dict[str, float]) -> DataFrame:
    """Recency, recent purchases and churn score of each request's customer as known when it arrived.

    ``requests`` has ``request_id``, ``customer_id`` and ``received_at``.  A request sees the
    purchases of earlier days that were loaded by then.  So every purchase becomes visible at
    one moment and leaves the last 30 days at another, and a request takes the running totals
    of these moments.  Totals run within a customer's day first and then over days, so a
    customer with very many purchases is spread over as many tasks as days.
    """
    midnight = lambda days: F.date_add("transaction_date", days).cast("timestamp_ntz")
    seen = F.greatest("loaded_at", midnight(1))
    moments = F.array(
        F.struct(seen.alias("at"), F.lit(1).alias("change"), F.col("transaction_date").alias("bought")),
        F.struct(F.greatest(seen, midnight(31)).alias("at"), F.lit(-1).alias("change"), F.lit(None).cast("date").alias("bought")),
    )
    asked = requests.select("customer_id").distinct()
    events = tx.join(asked, "customer_id", "left_semi").select("customer_id", F.explode(moments).alias("x")).select(
        "customer_id", "x.at", "x.change", "x.bought", F.lit(None).cast("long").alias("request_id")
    )
    asks = requests.select("customer_id", F.col("received_at").alias("at"), F.lit(0).alias("change"), F.lit(None).cast("date").alias("bought"), "request_id")
    both = events.unionByName(asks).withColumn("as_of", F.to_date("at"))

    # Moments equal to the request's own count: the frame holds all rows of the same time.
    today = Window.partitionBy("customer_id", "as_of").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_request = both.select(
        "customer_id", "as_of", "request_id", F.sum("change").over(today).alias("_change"), F.max("bought").over(today).alias("_bought")
    ).where("request_id IS NOT NULL")
    earlier = Window.partitionBy("customer_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("customer_id", "as_of").agg(F.sum("change").alias("change"), F.max("bought").alias("bought")).select(
        "customer_id", "as_of", F.sum("change").over(earlier).alias("_before"), F.max("bought").over(earlier).alias("_last")
    )
    found = at_request.join(days, ["customer_id", "as_of"]).select(
        "request_id", "customer_id", "as_of",
        F.datediff("as_of", F.greatest("_bought", "_last")).alias("recency"),
        (F.col("_change") + F.coalesce("_before", F.lit(0))).alias("recent_30d_frequency"),
    )
    active = F.coalesce(F.col("recency") < HORIZON_DAYS, F.lit(False))
    return found.withColumns({
        "is_active": active, "churn_probability": F.when(active, sigmoid(pinned_margin(churn_logit))).otherwise(F.lit(1.0)),
    })
