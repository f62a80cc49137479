, ps AS (SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency,
       CASE WHEN count(*) > 1 THEN sum(day_total) FILTER (WHERE k > 1) / (count(*) - 1) ELSE 0.0 END AS monetary_value
     FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date) AS k
           FROM (SELECT customer_id, transaction_date, sum(amount) AS day_total FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY 1, 2))
     GROUP BY customer_id), gg AS (SELECT max(value) FILTER (WHERE param = 'p') AS p, max(value) FILTER (WHERE param = 'q') AS q,
             max(value) FILTER (WHERE param = 'v') AS v FROM model_params WHERE model = 'gamma_gamma'), e AS (
  SELECT customer_id, frequency, monetary_value,
         CASE WHEN frequency <= 0 OR p * frequency + q - 1 <= 0 THEN monetary_value
              ELSE p * (v + frequency * monetary_value) / (p * frequency + q - 1) END AS expected_avg_profit
  FROM ps, gg WHERE frequency > 0 AND monetary_value > 0)
SELECT *, expected_avg_profit - monetary_value AS diff, 100.0 * (expected_avg_profit - monetary_value) / monetary_value AS diff_pct FROM e
