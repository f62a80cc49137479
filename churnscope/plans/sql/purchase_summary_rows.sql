, rows_ AS (SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency, CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS DOUBLE) AS recency,
       CAST(date_diff('day', min(transaction_date), DATE '2026-01-01') AS DOUBLE) AS T, avg(amount) AS monetary_value, sum(amount) AS total_spent,
       count(*) AS transaction_count, date_diff('day', max(transaction_date), DATE '2026-01-01') AS days_since_last
FROM valid WHERE transaction_date < DATE '2026-01-01' GROUP BY customer_id)
SELECT customer_id, frequency, recency, T, monetary_value, total_spent, transaction_count FROM rows_
