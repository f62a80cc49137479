, act AS (SELECT b.customer_id, m.signup_date, m.true_lifetime_days, b.last_transaction_date,
       CAST(date_diff('day', b.last_transaction_date, DATE '2025-12-31') AS INTEGER) AS recency, b.frequency, b.total_amount, b.avg_amount,
       CAST(date_diff('day', m.signup_date, b.last_transaction_date) AS INTEGER) AS days_active
FROM (SELECT customer_id, max(transaction_date) AS last_transaction_date, count(*) AS frequency, sum(amount) AS total_amount, avg(amount) AS avg_amount
      FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY customer_id) b
LEFT JOIN master m ON m.customer_id = b.customer_id), g AS (SELECT *, CASE WHEN true_lifetime_days > 0 AND true_lifetime_days <= 30 THEN '0-30' WHEN true_lifetime_days > 30 AND true_lifetime_days <= 60 THEN '31-60'
 WHEN true_lifetime_days > 60 AND true_lifetime_days <= 90 THEN '61-90' WHEN true_lifetime_days > 90 AND true_lifetime_days <= 150 THEN '91-150'
 WHEN true_lifetime_days > 150 AND true_lifetime_days <= 250 THEN '151-250' WHEN true_lifetime_days > 250 AND true_lifetime_days <= 365 THEN '251-365' END AS lifetime_group FROM act)
SELECT lifetime_group, count(*) AS customers, avg(recency) AS mean_recency, quantile_cont(recency, 0.5) AS median_recency,
       avg(frequency) AS mean_frequency, avg(total_amount) AS mean_total_amount, 100.0 * avg(CASE WHEN recency > 30 THEN 1.0 ELSE 0.0 END) AS pct_recency_over_30
FROM g WHERE lifetime_group IS NOT NULL GROUP BY lifetime_group
