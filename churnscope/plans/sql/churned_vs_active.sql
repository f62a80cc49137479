, act AS (SELECT b.customer_id, m.signup_date, m.true_lifetime_days, b.last_transaction_date,
       CAST(date_diff('day', b.last_transaction_date, DATE '2025-12-31') AS INTEGER) AS recency, b.frequency, b.total_amount, b.avg_amount,
       CAST(date_diff('day', m.signup_date, b.last_transaction_date) AS INTEGER) AS days_active
FROM (SELECT customer_id, max(transaction_date) AS last_transaction_date, count(*) AS frequency, sum(amount) AS total_amount, avg(amount) AS avg_amount
      FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY customer_id) b
LEFT JOIN master m ON m.customer_id = b.customer_id), lab AS (SELECT *, CAST(recency > 30 AS INTEGER) AS churn FROM act),
s AS (SELECT churn, 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM lab
      UNION ALL SELECT churn, 'frequency', frequency FROM lab UNION ALL SELECT churn, 'total_amount', total_amount FROM lab
      UNION ALL SELECT churn, 'avg_amount', avg_amount FROM lab UNION ALL SELECT churn, 'true_lifetime_days', true_lifetime_days FROM lab
      UNION ALL SELECT churn, 'days_active', days_active FROM lab)
SELECT metric, avg(v) FILTER (WHERE churn = 0) AS active_mean, quantile_cont(v, 0.5) FILTER (WHERE churn = 0) AS active_median,
       avg(v) FILTER (WHERE churn = 1) AS churned_mean, quantile_cont(v, 0.5) FILTER (WHERE churn = 1) AS churned_median
FROM s GROUP BY metric
