, gaps AS (SELECT CAST(date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, loaded_at, amount), transaction_date) AS INTEGER) AS gap FROM valid), g AS (SELECT gap FROM gaps WHERE gap IS NOT NULL)
SELECT 'gap' AS measure, t AS threshold, count(*) FILTER (WHERE gap <= t) AS count, 100.0 * count(*) FILTER (WHERE gap <= t) / count(*) AS pct
FROM g, (VALUES (30), (45), (60), (90)) v(t) GROUP BY t
UNION ALL
SELECT 'true_lifetime_days', t, count(*) FILTER (WHERE true_lifetime_days <= t), 100.0 * count(*) FILTER (WHERE true_lifetime_days <= t) / count(true_lifetime_days)
FROM master, (VALUES (30), (60), (90), (180)) v(t) GROUP BY t
