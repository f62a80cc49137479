, gaps AS (SELECT CAST(date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, loaded_at, amount), transaction_date) AS INTEGER) AS gap FROM valid), g AS (SELECT gap FROM gaps WHERE gap IS NOT NULL)
SELECT count(gap) AS count, avg(gap) AS mean, quantile_cont(gap, 0.5) AS median, stddev_samp(gap) AS std,
       quantile_cont(gap, 0.25) AS p25, quantile_cont(gap, 0.5) AS p50, quantile_cont(gap, 0.75) AS p75,
       quantile_cont(gap, 0.9) AS p90, quantile_cont(gap, 0.95) AS p95, quantile_cont(gap, 0.99) AS p99
FROM g
