, gaps AS (SELECT CAST(date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, loaded_at, amount), transaction_date) AS INTEGER) AS gap FROM valid), g AS (SELECT gap FROM gaps WHERE gap IS NOT NULL)
SELECT 'gap' AS column_name, unnest([0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS p,
       unnest(quantile_cont(gap, [0.25, 0.5, 0.75, 0.9, 0.95, 0.99])) AS value FROM g
UNION ALL
SELECT 'amount', unnest([0.25, 0.5, 0.75, 0.9, 0.95, 0.99]), unnest(quantile_cont(amount, [0.25, 0.5, 0.75, 0.9, 0.95, 0.99])) FROM valid
