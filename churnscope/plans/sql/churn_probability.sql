, h AS (SELECT customer_id, max(transaction_date) AS last, count(*) FILTER (WHERE date_diff('day', transaction_date, DATE '2026-01-01') <= 30) AS r30
        FROM valid WHERE transaction_date >= DATE '2026-01-01' - INTERVAL 90 DAY AND transaction_date < DATE '2026-01-01' GROUP BY customer_id),
p AS (SELECT max(value) FILTER (WHERE param = 'intercept') AS b0, max(value) FILTER (WHERE param = 'recency') AS b1,
             max(value) FILTER (WHERE param = 'recent_30d_frequency') AS b2 FROM model_params WHERE model = 'churn_logit')
SELECT customer_id, 1.0 / (1.0 + exp(-(b0 + b1 * date_diff('day', last, DATE '2026-01-01') + b2 * r30))) AS churn_probability
FROM h, p WHERE date_diff('day', last, DATE '2026-01-01') < 60
