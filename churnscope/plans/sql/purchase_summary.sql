, d AS (SELECT customer_id, transaction_date, sum(amount) AS day_total FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY 1, 2),
f AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date) AS k FROM d)
SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency,
       CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS DOUBLE) AS recency,
       CAST(date_diff('day', min(transaction_date), DATE '2025-12-31') AS DOUBLE) AS T,
       CASE WHEN count(*) > 1 THEN sum(day_total) FILTER (WHERE k > 1) / (count(*) - 1) ELSE 0.0 END AS monetary_value
FROM f GROUP BY customer_id
