, h AS (SELECT customer_id, transaction_date, amount, loaded_at, date_diff('day', transaction_date, DATE '2026-01-01') AS back
        FROM valid WHERE transaction_date >= DATE '2026-01-01' - INTERVAL 90 DAY AND transaction_date < DATE '2026-01-01'),
fut AS (SELECT DISTINCT customer_id FROM valid WHERE transaction_date >= DATE '2026-01-01' AND transaction_date < DATE '2026-01-01' + INTERVAL 60 DAY),
g AS (SELECT customer_id, date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, loaded_at, amount), transaction_date) AS gap,
             row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, loaded_at DESC, amount DESC) AS rlast FROM h),
gi AS (SELECT customer_id, coalesce(avg(gap), 0) AS mean_interval, coalesce(stddev_pop(gap), 0) AS std_interval, coalesce(min(gap), 0) AS min_interval,
              coalesce(max(gap), 0) AS max_interval, coalesce(max(gap) FILTER (WHERE rlast = 1), 0) AS last_interval FROM g GROUP BY customer_id),
b AS (SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase, count(*) AS frequency, avg(amount) AS monetary,
             sum(amount) AS total_spent, coalesce(stddev_samp(amount), 0) AS std_transaction, quantile_cont(amount, 0.5) AS median_transaction,
             count(*) FILTER (WHERE back <= 30) AS r30n, coalesce(sum(amount) FILTER (WHERE back <= 30), 0) AS r30s,
             count(*) FILTER (WHERE back > 30 AND back <= 60) AS p30n, coalesce(sum(amount) FILTER (WHERE back > 30 AND back <= 60), 0) AS p30s,
             count(*) FILTER (WHERE back <= 90) AS l90n, coalesce(sum(amount) FILTER (WHERE back <= 90), 0) AS l90s
      FROM h GROUP BY customer_id),
f AS (SELECT b.*, gi.mean_interval, gi.std_interval, gi.min_interval, gi.max_interval, gi.last_interval,
             CAST(date_diff('day', last_purchase, DATE '2026-01-01') AS INTEGER) AS recency,
             CAST(date_diff('day', first_purchase, DATE '2026-01-01') AS INTEGER) AS customer_age_days,
             CAST(date_diff('day', first_purchase, last_purchase) AS INTEGER) AS active_duration
      FROM b JOIN gi USING (customer_id)),
rk AS (SELECT *, count(*) OVER () AS n, row_number() OVER (ORDER BY recency, customer_id) AS kr,
              row_number() OVER (ORDER BY frequency, customer_id) AS kf, row_number() OVER (ORDER BY monetary, customer_id) AS km FROM f),
sc AS (SELECT *, 6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (kr - 1) + n - 2) // (n - 1)) END AS R_score,
              CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (kf - 1) + n - 2) // (n - 1)) END AS F_score,
              CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (km - 1) + n - 2) // (n - 1)) END AS M_score FROM rk),
a AS (SELECT sc.*, R_score + F_score + M_score AS RFM_score, r30n - p30n AS frequency_trend, r30s - p30s AS amount_trend,
             CASE WHEN r30n > 0 THEN r30s / r30n ELSE 0.0 END AS r30avg, CASE WHEN p30n > 0 THEN p30s / p30n ELSE 0.0 END AS p30avg,
             CASE WHEN R_score >= 4 AND F_score >= 4 THEN 'Champions' WHEN R_score >= 4 AND F_score >= 2 THEN 'Loyal' WHEN R_score >= 4 THEN 'Promising'
                  WHEN R_score = 3 AND F_score >= 3 THEN 'Potential Loyalist' WHEN R_score = 3 THEN 'New Customers'
                  WHEN R_score = 2 AND F_score >= 3 THEN 'At Risk' WHEN R_score = 2 THEN 'About to Sleep'
                  WHEN F_score >= 3 THEN 'Cannot Lose Them' ELSE 'Hibernating' END AS segment
      FROM sc),
snapshot AS (
SELECT a.customer_id, DATE '2026-01-01' AS snapshot_date, first_purchase, last_purchase, recency, frequency, monetary, total_spent, customer_age_days, active_duration,
  monetary AS avg_transaction, std_transaction, median_transaction,
  frequency / (customer_age_days + 1.0) AS purchase_frequency_rate,
  greatest(0.0, active_duration / (frequency - 1 + 1e-6)) AS avg_days_between_purchases,
  std_transaction / (monetary + 1e-6) AS cv_spending, total_spent / (customer_age_days + 1.0) AS spending_per_day,
  r30n AS recent_30d_frequency, r30s AS recent_30d_amount, r30avg AS recent_30d_avg,
  p30n AS previous_30d_frequency, p30s AS previous_30d_amount, p30avg AS previous_30d_avg,
  l90n AS last_90d_frequency, l90s AS last_90d_amount, frequency_trend, amount_trend,
  r30n / (p30n + 1.0) AS frequency_trend_ratio, r30s / (p30s + 1.0) AS amount_trend_ratio,
  CAST(frequency_trend < 0 AS INTEGER) AS is_frequency_declining, CAST(amount_trend < 0 AS INTEGER) AS is_amount_declining,
  CAST(frequency_trend < 0 OR amount_trend < 0 AS INTEGER) AS is_declining,
  CAST(r30n = 0 AS INTEGER) AS no_activity_30d, CAST(r30n = 0 AND p30n = 0 AS INTEGER) AS no_activity_60d,
  CAST(mean_interval AS DOUBLE) AS mean_interval, CAST(std_interval AS DOUBLE) AS std_interval, CAST(min_interval AS DOUBLE) AS min_interval,
  CAST(max_interval AS DOUBLE) AS max_interval, CAST(last_interval AS DOUBLE) AS last_interval,
  std_interval / (mean_interval + 1e-6) AS cv_interval, recency / (mean_interval + 1e-6) AS recency_vs_mean_interval,
  R_score, F_score, M_score, RFM_score, CAST(RFM_score >= 12 AS INTEGER) AS is_high_value,
  CAST(segment IN ('About to Sleep', 'At Risk', 'Hibernating', 'Cannot Lose Them') AS INTEGER) AS is_at_risk,
  recency / (customer_age_days + 1.0) AS recency_to_tenure_ratio, r30n / (frequency + 1.0) AS recent_frequency_ratio,
  r30s / (total_spent + 1.0) AS recent_amount_ratio, r30avg / (monetary + 1.0) AS recent_avg_vs_overall,
  (RFM_score - 3) / 12.0 AS RFM_score_normalized, segment,
  CAST(fut.customer_id IS NULL AS INTEGER) AS label, CASE WHEN fut.customer_id IS NULL THEN 'Churned' ELSE 'Retained' END AS churn_label,
  DATE '2026-01-01' + INTERVAL 59 DAY <= (SELECT max(transaction_date) FROM valid) AS label_complete
FROM a LEFT JOIN fut USING (customer_id) WHERE recency < 60
)
SELECT * FROM snapshot
