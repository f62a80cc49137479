, m AS (SELECT customer_id, date_trunc('month', signup_date) AS c FROM master WHERE signup_date IS NOT NULL),
s AS (SELECT c, count(*) AS n FROM m GROUP BY c),
g AS (SELECT c, n, unnest(generate_series(c, (SELECT date_trunc('month', max(transaction_date)) FROM valid), INTERVAL 1 MONTH)) AS d FROM s),
b AS (SELECT c, date_trunc('month', transaction_date) AS d, count(DISTINCT customer_id) AS k FROM m JOIN valid USING (customer_id) GROUP BY ALL)
SELECT strftime(g.c, '%Y-%m') AS cohort, strftime(g.d, '%Y-%m') AS month, date_diff('month', g.c, g.d) AS months_since_signup,
       n AS cohort_size, coalesce(k, 0) AS buyers, coalesce(k, 0) / n AS retention
FROM g LEFT JOIN b ON g.c = b.c AND g.d = b.d
