, rfm AS (SELECT customer_id, CAST(date_diff('day', max(transaction_date), DATE '2026-01-01') AS INTEGER) AS recency, count(*) AS frequency,
       avg(amount) AS monetary, sum(amount) AS total_spent, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       CAST(date_diff('day', min(transaction_date), DATE '2026-01-01') AS INTEGER) AS customer_age_days
FROM valid WHERE transaction_date < DATE '2026-01-01' GROUP BY customer_id), rk AS (SELECT customer_id, recency, frequency, monetary, count(*) OVER () AS n,
       row_number() OVER (ORDER BY recency, customer_id) AS kr, row_number() OVER (ORDER BY frequency, customer_id) AS kf,
       row_number() OVER (ORDER BY monetary, customer_id) AS km FROM rfm),
rs AS (SELECT customer_id, recency, frequency, monetary,
       6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (kr - 1) + n - 2) // (n - 1)) END AS R_rank,
       CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (kf - 1) + n - 2) // (n - 1)) END AS F_score,
       CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (km - 1) + n - 2) // (n - 1)) END AS M_score FROM rk)
SELECT customer_id, R_rank AS R_score, F_score, M_score, R_rank + F_score + M_score AS RFM_score FROM rs
