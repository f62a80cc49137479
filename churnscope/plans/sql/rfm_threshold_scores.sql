, rows_ AS (SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency, CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS DOUBLE) AS recency,
       CAST(date_diff('day', min(transaction_date), DATE '2026-01-01') AS DOUBLE) AS T, avg(amount) AS monetary_value, sum(amount) AS total_spent,
       count(*) AS transaction_count, date_diff('day', max(transaction_date), DATE '2026-01-01') AS days_since_last
FROM valid WHERE transaction_date < DATE '2026-01-01' GROUP BY customer_id), sc AS (SELECT customer_id,
  CASE WHEN days_since_last < 15 THEN 5 WHEN days_since_last < 30 THEN 4 WHEN days_since_last < 60 THEN 3 WHEN days_since_last < 90 THEN 2 ELSE 1 END AS R_score,
  CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 5 THEN 4 WHEN frequency >= 3 THEN 3 WHEN frequency >= 1 THEN 2 ELSE 1 END AS F_score,
  CASE WHEN monetary_value >= 100 THEN 5 WHEN monetary_value >= 50 THEN 4 WHEN monetary_value >= 25 THEN 3 WHEN monetary_value >= 10 THEN 2 ELSE 1 END AS M_score FROM rows_)
SELECT customer_id, R_score, F_score, M_score, R_score + F_score + M_score AS RFM_score FROM sc
