SELECT customer_id, transaction_date, gap FROM (
  SELECT customer_id, transaction_date,
         CAST(date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, loaded_at, amount), transaction_date) AS INTEGER) AS gap
  FROM valid)
WHERE gap IS NOT NULL
