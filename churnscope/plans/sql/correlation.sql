, act AS (SELECT b.customer_id, m.signup_date, m.true_lifetime_days, b.last_transaction_date,
       CAST(date_diff('day', b.last_transaction_date, DATE '2025-12-31') AS INTEGER) AS recency, b.frequency, b.total_amount, b.avg_amount,
       CAST(date_diff('day', m.signup_date, b.last_transaction_date) AS INTEGER) AS days_active
FROM (SELECT customer_id, max(transaction_date) AS last_transaction_date, count(*) AS frequency, sum(amount) AS total_amount, avg(amount) AS avg_amount
      FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY customer_id) b
LEFT JOIN master m ON m.customer_id = b.customer_id)
SELECT 'recency' AS column_a, 'true_lifetime_days' AS column_b, count(*) FILTER (WHERE recency IS NOT NULL AND true_lifetime_days IS NOT NULL) AS n, corr(recency, true_lifetime_days) AS corr FROM act
UNION ALL SELECT 'frequency', 'true_lifetime_days', count(*) FILTER (WHERE frequency IS NOT NULL AND true_lifetime_days IS NOT NULL), corr(frequency, true_lifetime_days) FROM act
UNION ALL SELECT 'total_amount', 'true_lifetime_days', count(*) FILTER (WHERE total_amount IS NOT NULL AND true_lifetime_days IS NOT NULL), corr(total_amount, true_lifetime_days) FROM act
