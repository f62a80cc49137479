"""Reference SQL for the jobs, written independently for DuckDB.

Each statement runs over the raw input tables registered as views under their
own names (``shoppers``, ``purchases``, ``score_requests``, ``model_params``)
and states what the job of the same name returns with its default
parameters.  The statements live in ``sql/<job name>.sql``; each starts after
the shared ``valid`` (valid purchases) and ``master`` (customer master) views,
which are prefixed here.  The survival statements reuse the snapshot
statement at the test cutoff and are composed below.
"""

from __future__ import annotations

from pathlib import Path

from churnscope.sources import tables

SQL_DIR = Path(__file__).with_name("sql")


def snapshot_ctes(cutoff: str) -> str:
    """The CTEs of the snapshot statement at ``cutoff`` (ends with the ``snapshot`` view)."""
    body = (SQL_DIR / "feature_snapshot.sql").read_text()
    return body[: body.rindex("SELECT * FROM snapshot")].replace("2026-01-01", cutoff)


COX_COVARIATES_SQL = (
    "recency", "frequency", "monetary", "RFM_score", "purchase_frequency_rate",
    "recent_30d_frequency", "frequency_trend", "is_declining", "cv_spending",
)


def _finite(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END"


# Survival table of the snapshot at the test cutoff, observed at 2026-01-01, and its Cox matrix.
SURVIVAL_CTES = snapshot_ctes("2025-10-31") + """,
st AS (SELECT s.*, m.true_lifetime_days AS T, date_diff('day', m.signup_date, DATE '2026-01-01') AS censor_time,
         CASE WHEN m.true_lifetime_days IS NOT NULL AND m.signup_date IS NOT NULL
              THEN greatest(1, least(m.true_lifetime_days, date_diff('day', m.signup_date, DATE '2026-01-01'))) END AS duration,
         CASE WHEN m.true_lifetime_days IS NOT NULL AND m.signup_date IS NOT NULL
              THEN CAST(m.true_lifetime_days <= date_diff('day', m.signup_date, DATE '2026-01-01') AS INTEGER) END AS event
       FROM snapshot s LEFT JOIN master m USING (customer_id)),
cm AS (SELECT customer_id, """ + _finite("duration") + " AS duration, " + _finite("event") + " AS event, " + ", ".join(
    f"{_finite(c)} AS {c}" for c in COX_COVARIATES_SQL
) + """ FROM st),
zs AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) > 0 THEN stddev_pop({c}) ELSE 1.0 END AS s_{c}" for c in COX_COVARIATES_SQL
) + """ FROM cm),
cf AS (SELECT """ + ", ".join(
    f"coalesce(max(value) FILTER (WHERE param = '{c}'), 0.0) AS b_{c}" for c in COX_COVARIATES_SQL
) + """ FROM model_params WHERE model = 'cox'),
wk AS (SELECT cm.*, exp(""" + " + ".join(f"b_{c} * ({c} - m_{c}) / s_{c}" for c in COX_COVARIATES_SQL) + """) AS w FROM cm, zs, cf)
"""

COX_MATRIX_SQL = tables.with_clean_inputs(SURVIVAL_CTES + "SELECT * FROM cm")

SURVIVAL_SUMMARY_SQL = tables.with_clean_inputs(
    SURVIVAL_CTES
    + """SELECT count(*) AS rows, count(*) FILTER (WHERE event = 1) AS events, count(*) FILTER (WHERE event = 0) AS censored,
  count(*) FILTER (WHERE event = 1) / nullif(count(*) FILTER (WHERE event IS NOT NULL), 0) AS event_rate,
  avg(duration) AS duration_mean, quantile_cont(duration, 0.5) AS duration_median, min(duration) AS duration_min, max(duration) AS duration_max,
  avg(T) AS T_mean, quantile_cont(T, 0.5) AS T_median, avg(censor_time) AS censor_mean, quantile_cont(censor_time, 0.5) AS censor_median
FROM st"""
)

BASELINE_HAZARD_SQL = tables.with_clean_inputs(
    SURVIVAL_CTES
    + """, d AS (SELECT duration, sum(event) AS ev, count(*) AS n, sum(w) AS ws FROM wk GROUP BY duration),
r AS (SELECT duration, ev, sum(n) OVER (ORDER BY duration DESC) AS at_risk, sum(ws) OVER (ORDER BY duration DESC) AS risk_sum FROM d)
SELECT CAST(duration AS INTEGER) AS duration, CAST(ev AS BIGINT) AS events, at_risk, risk_sum, ev / risk_sum AS hazard,
       sum(ev / risk_sum) OVER (ORDER BY duration) AS cumulative_hazard FROM r"""
)

CONCORDANCE_INDEX_SQL = tables.with_clean_inputs(
    SURVIVAL_CTES
    + """, pairs AS (SELECT i.w AS wi, j.w AS wj FROM wk i JOIN wk j
                ON i.event = 1 AND (j.duration > i.duration OR (j.duration = i.duration AND j.event = 0)))
SELECT count(*) AS comparable, count(*) FILTER (WHERE wi > wj) AS concordant, count(*) FILTER (WHERE wi = wj) AS tied,
       (count(*) FILTER (WHERE wi > wj) + 0.5 * count(*) FILTER (WHERE wi = wj)) / nullif(count(*), 0) AS c_index FROM pairs"""
)

_BASELINE_CTES = """, d AS (SELECT duration, sum(event) AS ev, sum(w) AS ws FROM wk GROUP BY duration),
bh AS (SELECT duration AS u, sum(ev / rs) OVER (ORDER BY duration) AS h
       FROM (SELECT duration, ev, sum(ws) OVER (ORDER BY duration DESC) AS rs FROM d)),
ts AS (SELECT t FROM (VALUES (30), (60), (90), (180), (365)) v(t)),
h0 AS (SELECT t, CASE WHEN t <= (SELECT min(u) FROM bh) THEN (SELECT h FROM bh ORDER BY u LIMIT 1)
                      WHEN t >= (SELECT max(u) FROM bh) THEN (SELECT h FROM bh ORDER BY u DESC LIMIT 1)
                      WHEN hi.u = lo.u THEN lo.h
                      ELSE lo.h + (t - lo.u) / (hi.u - lo.u) * (hi.h - lo.h) END AS h
       FROM ts
       LEFT JOIN LATERAL (SELECT u, h FROM bh WHERE u <= ts.t ORDER BY u DESC LIMIT 1) lo ON true
       LEFT JOIN LATERAL (SELECT u, h FROM bh WHERE u >= ts.t ORDER BY u LIMIT 1) hi ON true)
"""

SURVIVAL_PROBABILITIES_SQL = tables.with_clean_inputs(
    SURVIVAL_CTES
    + _BASELINE_CTES
    + """, s AS (SELECT wk.customer_id, h0.t, exp(-h0.h * wk.w) AS s FROM wk, h0)
SELECT customer_id, """
    + ", ".join(f"max(s) FILTER (WHERE t = {t}) AS s_{t}" for t in (30, 60, 90, 180, 365))
    + ", "
    + ", ".join(f"1 - max(s) FILTER (WHERE t = {t}) AS churn_risk_{t}d" for t in (30, 60, 90, 180, 365))
    + " FROM s GROUP BY customer_id"
)

REMAINING_LIFETIME_SQL = tables.with_clean_inputs(
    SURVIVAL_CTES
    + _BASELINE_CTES
    + """, med AS (SELECT wk.customer_id, wk.duration, min(bh.u) FILTER (WHERE exp(-bh.h * wk.w) <= 0.5) AS median_lifetime
             FROM wk, bh GROUP BY wk.customer_id, wk.duration)
SELECT customer_id, median_lifetime, greatest(0.0, median_lifetime - duration) AS remaining_lifetime FROM med"""
)

_LOGIT = """lp AS (SELECT max(value) FILTER (WHERE param = 'intercept') AS b0, max(value) FILTER (WHERE param = 'recency') AS b1,
             max(value) FILTER (WHERE param = 'recent_30d_frequency') AS b2 FROM model_params WHERE model = 'churn_logit')"""

PREDICT_CHURN_SQL = tables.with_clean_inputs(
    snapshot_ctes("2026-01-01")
    + ", " + _LOGIT + """,
pc AS (SELECT m.customer_id, s.customer_id IS NOT NULL AS is_active,
              CASE WHEN s.customer_id IS NULL THEN 1.0
                   ELSE least(1.0, 1.0 / (1.0 + exp(-(b0 + b1 * s.recency + b2 * s.recent_30d_frequency))) * 60 / 60.0) END AS p
       FROM master m LEFT JOIN snapshot s USING (customer_id), lp)
SELECT customer_id, 60 AS horizon_days, is_active, floor(p * 10000 + 0.5) / 10000 AS churn_probability,
       CASE WHEN p < 0.3 THEN 'low_risk' WHEN p < 0.5 THEN 'medium_risk' WHEN p < 0.7 THEN 'high_risk' ELSE 'critical_risk' END AS risk_level
FROM pc"""
)

RISK_BAND_SUMMARY_SQL = tables.with_clean_inputs(
    snapshot_ctes("2025-10-31")
    + ", " + _LOGIT + """,
sc2 AS (SELECT s.*, 1.0 / (1.0 + exp(-(b0 + b1 * s.recency + b2 * s.recent_30d_frequency))) AS score FROM snapshot s, lp),
bd AS (SELECT *, CASE WHEN score < 0.3 THEN 'Low Risk' WHEN score < 0.5 THEN 'Medium Risk' WHEN score < 0.7 THEN 'High Risk' ELSE 'Critical Risk' END AS risk_segment FROM sc2)
SELECT risk_segment, count(*) AS customers, avg(label) AS actual_churn_rate, avg(score) AS mean_probability,
       avg(total_spent) AS mean_total_spent, avg(monetary) AS mean_monetary FROM bd GROUP BY risk_segment"""
)

TEMPORAL_SPLIT_SQL = tables.with_clean_inputs(
    ", "
    + ", ".join(
        "s{i} AS (".format(i=i) + "WITH " + snapshot_ctes(c).lstrip(", \n") + " SELECT customer_id, label FROM snapshot)"
        for i, c in enumerate(
            ["2025-03-31", "2025-04-30", "2025-05-31", "2025-06-30", "2025-07-31", "2025-08-31", "2025-09-30", "2025-10-31"]
        )
    )
    + """, tr AS (SELECT * FROM s0 UNION ALL SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3
            UNION ALL SELECT * FROM s4 UNION ALL SELECT * FROM s5 UNION ALL SELECT * FROM s6)
SELECT 'train' AS split, 7 AS n_cutoffs, count(*) AS rows, count(DISTINCT customer_id) AS customers, avg(label) AS churn_rate,
       DATE '2025-03-31' AS first_cutoff, DATE '2025-09-30' AS last_cutoff, DATE '2025-11-28' AS label_end, true AS overlaps_test FROM tr
UNION ALL
SELECT 'test', 1, count(*), count(DISTINCT customer_id), avg(label), DATE '2025-10-31', DATE '2025-10-31', DATE '2025-12-29', false FROM s7"""
)

TRAIN_CUTOFFS_SQL = ("2025-03-31", "2025-04-30", "2025-05-31", "2025-06-30", "2025-07-31", "2025-08-31", "2025-09-30")

# Training snapshots: the snapshot statement at each training cutoff, stacked.
_TRAIN_CTES = (
    ", "
    + ", ".join(
        f"t{i} AS (WITH " + snapshot_ctes(c).lstrip(", \n") + " SELECT * FROM snapshot)" for i, c in enumerate(TRAIN_CUTOFFS_SQL)
    )
    + ", train AS ("
    + " UNION ALL ".join(f"SELECT * FROM t{i}" for i in range(len(TRAIN_CUTOFFS_SQL)))
    + ")"
)

TRAINING_SNAPSHOTS_SQL = tables.with_clean_inputs(_TRAIN_CTES + " SELECT * FROM train")

_VALIDATED = (SQL_DIR / "request_validation.sql").read_text().strip()
REQUEST_TIME_SCORES_SQL = tables.with_clean_inputs(
    ", rv AS (WITH " + _VALIDATED.lstrip(", \n") + """),
q AS (SELECT DISTINCT rv.request_id, rv.customer_id, s.received_at, CAST(s.received_at AS DATE) AS as_of FROM rv JOIN score_requests s USING (request_id)
      WHERE status = 200 AND rv.endpoint <> 'rank_customers_for_retention'),
lp AS (SELECT max(value) FILTER (WHERE param = 'intercept') AS b0, max(value) FILTER (WHERE param = 'recency') AS b1,
              max(value) FILTER (WHERE param = 'recent_30d_frequency') AS b2 FROM model_params WHERE model = 'churn_logit'),
n AS (SELECT q.request_id, q.customer_id, as_of, max(transaction_date) AS last,
             count(*) FILTER (WHERE transaction_date >= as_of - INTERVAL 30 DAY) AS recent_30d_frequency
      FROM q LEFT JOIN valid v ON v.customer_id = q.customer_id AND transaction_date < as_of AND loaded_at <= received_at GROUP BY ALL),
k AS (SELECT *, date_diff('day', last, as_of) AS recency FROM n)
SELECT request_id, customer_id, as_of, recency, recent_30d_frequency, coalesce(recency < 60, false) AS is_active,
       CASE WHEN recency < 60 THEN 1 / (1 + exp(-(b0 + b1 * recency + b2 * recent_30d_frequency))) ELSE 1.0 END AS churn_probability FROM k, lp"""
)

# Moves between segments from each month end to the next.
_MONTH_ENDS_SQL = (*TRAIN_CUTOFFS_SQL, "2025-10-31", "2025-11-30", "2025-12-31")
SEGMENT_MIGRATION_SQL = tables.with_clean_inputs(
    ", "
    + ", ".join(f"e{i} AS (WITH " + snapshot_ctes(c).lstrip(", \n") + " SELECT customer_id, segment FROM snapshot)" for i, c in enumerate(_MONTH_ENDS_SQL))
    + ", moves AS ("
    + " UNION ALL ".join(
        f"SELECT DATE '{a}' AS from_cutoff, DATE '{b}' AS to_cutoff, x.segment AS from_segment, "
        f"CASE WHEN y.customer_id IS NULL THEN 'Inactive' ELSE y.segment END AS to_segment "
        f"FROM e{i} x LEFT JOIN e{i + 1} y USING (customer_id)"
        for i, (a, b) in enumerate(zip(_MONTH_ENDS_SQL, _MONTH_ENDS_SQL[1:]))
    )
    + ") SELECT *, customers / sum(customers) OVER (PARTITION BY from_cutoff, from_segment) AS share "
    "FROM (SELECT from_cutoff, to_cutoff, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL)"
)

FEATURES_SQL = [
    "recency", "frequency", "monetary", "total_spent", "customer_age_days", "active_duration", "avg_transaction",
    "std_transaction", "median_transaction", "purchase_frequency_rate", "avg_days_between_purchases", "cv_spending",
    "spending_per_day", "recent_30d_frequency", "recent_30d_amount", "recent_30d_avg", "previous_30d_frequency",
    "previous_30d_amount", "previous_30d_avg", "last_90d_frequency", "last_90d_amount", "frequency_trend", "amount_trend",
    "frequency_trend_ratio", "amount_trend_ratio", "is_frequency_declining", "is_amount_declining", "is_declining",
    "no_activity_30d", "no_activity_60d", "mean_interval", "std_interval", "min_interval", "max_interval", "last_interval",
    "cv_interval", "recency_vs_mean_interval", "R_score", "F_score", "M_score", "RFM_score", "is_high_value", "is_at_risk",
    "recency_to_tenure_ratio", "recent_frequency_ratio", "recent_amount_ratio", "recent_avg_vs_overall", "RFM_score_normalized",
]

_MATRIX_CTE = ", mx AS (SELECT " + ", ".join(f"{_finite(c)} AS {c}" for c in FEATURES_SQL) + ", label FROM train)"

STANDARDIZE_FEATURES_SQL = tables.with_clean_inputs(
    _TRAIN_CTES
    + _MATRIX_CTE
    + " "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {i} AS position, avg({c}) AS mean, "
        f"CASE WHEN stddev_pop({c}) > 0 THEN stddev_pop({c}) ELSE 1.0 END AS scale FROM mx"
        for i, c in enumerate(FEATURES_SQL)
    )
)

FEATURE_LABEL_CORRELATION_SQL = tables.with_clean_inputs(
    _TRAIN_CTES
    + _MATRIX_CTE
    + ", cr AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CASE WHEN stddev_samp({c}) = 0 OR stddev_samp(label) = 0 THEN NULL "
        f"ELSE corr({c}, label) END AS corr FROM mx"
        for c in FEATURES_SQL
    )
    + ") SELECT feature, corr, CAST(row_number() OVER (ORDER BY round(abs(corr), 12) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM cr"
)
