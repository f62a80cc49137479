, st AS (SELECT customer_id, CAST(date_diff('day', max(transaction_date), DATE '2025-12-31') AS INTEGER) AS recency FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY customer_id)
SELECT w AS window_days, count(*) FILTER (WHERE recency > w) AS churned, count(*) FILTER (WHERE NOT recency > w) AS active,
       100.0 * count(*) FILTER (WHERE recency > w) / count(*) AS churn_pct
FROM st, (VALUES (30), (45), (60), (90)) v(w) GROUP BY w
