, h AS (SELECT customer_id, max(transaction_date) AS last, count(*) FILTER (WHERE date_diff('day', transaction_date, DATE '2025-10-31') <= 30) AS r30
        FROM valid WHERE transaction_date >= DATE '2025-10-31' - INTERVAL 90 DAY AND transaction_date < DATE '2025-10-31' GROUP BY customer_id),
fut AS (SELECT DISTINCT customer_id FROM valid WHERE transaction_date >= DATE '2025-10-31' AND transaction_date < DATE '2025-10-31' + INTERVAL 60 DAY),
p AS (SELECT max(value) FILTER (WHERE param = 'intercept') AS b0, max(value) FILTER (WHERE param = 'recency') AS b1,
             max(value) FILTER (WHERE param = 'recent_30d_frequency') AS b2 FROM model_params WHERE model = 'churn_logit'),
t AS (SELECT h.customer_id, 1.0 / (1.0 + exp(-(b0 + b1 * date_diff('day', last, DATE '2025-10-31') + b2 * r30))) AS score,
             CAST(fut.customer_id IS NULL AS INTEGER) AS label
      FROM h CROSS JOIN p LEFT JOIN fut ON fut.customer_id = h.customer_id WHERE date_diff('day', last, DATE '2025-10-31') < 60)
SELECT count(*) AS n, avg(pow(score - label, 2)) AS brier FROM t
