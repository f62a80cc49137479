, gaps AS (SELECT CAST(date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, loaded_at, amount), transaction_date) AS INTEGER) AS gap FROM valid), c AS (SELECT gap, count(*) AS count FROM gaps WHERE gap IS NOT NULL GROUP BY gap)
SELECT gap, count, CAST(sum(count) OVER (ORDER BY gap) AS BIGINT) AS cumulative_count,
       sum(count) OVER (ORDER BY gap) / sum(count) OVER () AS share
FROM c
