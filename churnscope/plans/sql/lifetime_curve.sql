, lp AS (SELECT customer_id, max(transaction_date) AS last FROM valid WHERE transaction_date < DATE '2026-01-01' GROUP BY customer_id),
j AS (SELECT last, signup_date, true_lifetime_days AS t, date_diff('day', signup_date, DATE '2025-11-02') AS c
      FROM master JOIN lp USING (customer_id) WHERE signup_date < DATE '2025-11-02'),
r AS (SELECT 'inferred' AS basis, greatest(1, CASE WHEN last < DATE '2025-11-02' THEN date_diff('day', signup_date, last) ELSE c END) AS duration,
             CAST(last < DATE '2025-11-02' AS INTEGER) AS gone FROM j
      UNION ALL SELECT 'known', greatest(1, least(t, c)), CAST(t <= c AS INTEGER) FROM j WHERE t IS NOT NULL),
g AS (SELECT basis, duration, count(*) AS n, sum(gone) AS ended FROM r GROUP BY ALL),
h AS (SELECT basis, duration, ended, sum(n) OVER (PARTITION BY basis ORDER BY duration DESC) AS at_risk FROM g)
SELECT x.basis, x.duration, x.at_risk, x.ended, product(1 - y.ended / y.at_risk) AS survival
FROM h x JOIN h y ON y.basis = x.basis AND y.duration <= x.duration GROUP BY ALL
