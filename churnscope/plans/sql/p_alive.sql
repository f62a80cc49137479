, rows_ AS (SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency, CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS DOUBLE) AS recency,
       CAST(date_diff('day', min(transaction_date), DATE '2026-01-01') AS DOUBLE) AS T
     FROM valid WHERE transaction_date < DATE '2026-01-01' GROUP BY customer_id),
p AS (SELECT max(value) FILTER (WHERE param = 'r') AS r, max(value) FILTER (WHERE param = 'alpha') AS alpha,
             max(value) FILTER (WHERE param = 'a') AS a, max(value) FILTER (WHERE param = 'b') AS b
      FROM model_params WHERE model = 'bgnbd')
SELECT customer_id, frequency, recency, T,
  CASE WHEN frequency = 0 THEN 1.0 ELSE 1.0 / (1.0 + p.a / (p.b + frequency - 1) * pow((p.alpha + T) / (p.alpha + recency), p.r + frequency)) END AS p_alive
FROM rows_, p
