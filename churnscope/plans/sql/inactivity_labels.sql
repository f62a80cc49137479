, st AS (SELECT customer_id, CAST(date_diff('day', max(transaction_date), DATE '2025-12-31') AS INTEGER) AS recency FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY customer_id)
SELECT customer_id, recency, CAST(recency > 30 AS INTEGER) AS churn_30d, CAST(recency > 45 AS INTEGER) AS churn_45d,
       CAST(recency > 60 AS INTEGER) AS churn_60d, CAST(recency > 90 AS INTEGER) AS churn_90d FROM st
