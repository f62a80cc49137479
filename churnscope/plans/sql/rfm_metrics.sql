, rfm AS (SELECT customer_id, CAST(date_diff('day', max(transaction_date), DATE '2026-01-01') AS INTEGER) AS recency, count(*) AS frequency,
       avg(amount) AS monetary, sum(amount) AS total_spent, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       CAST(date_diff('day', min(transaction_date), DATE '2026-01-01') AS INTEGER) AS customer_age_days
FROM valid WHERE transaction_date < DATE '2026-01-01' GROUP BY customer_id)
SELECT * FROM rfm
