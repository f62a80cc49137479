SELECT customer_id, count(*) AS n_purchases, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       sum(amount) AS total, avg(amount) AS mean, stddev_samp(amount) AS std,
       CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS INTEGER) AS span_days,
       CAST(date_diff('day', max(transaction_date), DATE '2025-12-31') AS INTEGER) AS recency
FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY customer_id
