, rows_ AS (SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS x, CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS DOUBLE) AS tx,
       CAST(date_diff('day', min(transaction_date), DATE '2026-01-01') AS DOUBLE) AS T
     FROM valid WHERE transaction_date < DATE '2026-01-01' GROUP BY customer_id),
p AS (SELECT max(value) FILTER (WHERE param = 'r') AS r, max(value) FILTER (WHERE param = 'alpha') AS alpha,
             max(value) FILTER (WHERE param = 'a') AS a, max(value) FILTER (WHERE param = 'b') AS b FROM model_params WHERE model = 'bgnbd'),
pa AS (SELECT CASE WHEN x = 0 THEN 1.0 ELSE 1.0 / (1.0 + p.a / (p.b + x - 1) * pow((p.alpha + T) / (p.alpha + tx), p.r + x)) END AS v FROM rows_, p),
b AS (SELECT CASE WHEN v <= 0.3 THEN 'Critical' WHEN v <= 0.5 THEN 'High' WHEN v <= 0.7 THEN 'Medium' ELSE 'Low' END AS band FROM pa)
SELECT n.band, count(b.band) AS customers, 100.0 * count(b.band) / (SELECT count(*) FROM pa) AS pct
FROM (VALUES ('Critical'), ('High'), ('Medium'), ('Low')) n(band) LEFT JOIN b ON b.band = n.band GROUP BY n.band
