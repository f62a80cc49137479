, h AS (SELECT customer_id, max(transaction_date) AS last, count(*) FILTER (WHERE date_diff('day', transaction_date, DATE '2025-10-31') <= 30) AS r30
        FROM valid WHERE transaction_date >= DATE '2025-10-31' - INTERVAL 90 DAY AND transaction_date < DATE '2025-10-31' GROUP BY customer_id),
fut AS (SELECT DISTINCT customer_id FROM valid WHERE transaction_date >= DATE '2025-10-31' AND transaction_date < DATE '2025-10-31' + INTERVAL 60 DAY),
p AS (SELECT max(value) FILTER (WHERE param = 'intercept') AS b0, max(value) FILTER (WHERE param = 'recency') AS b1,
             max(value) FILTER (WHERE param = 'recent_30d_frequency') AS b2 FROM model_params WHERE model = 'churn_logit'),
t AS (SELECT h.customer_id, 1.0 / (1.0 + exp(-(b0 + b1 * date_diff('day', last, DATE '2025-10-31') + b2 * r30))) AS score,
             CAST(fut.customer_id IS NULL AS INTEGER) AS label
      FROM h CROSS JOIN p LEFT JOIN fut ON fut.customer_id = h.customer_id WHERE date_diff('day', last, DATE '2025-10-31') < 60), c AS (SELECT count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND NOT score > 0.5) AS tn,
                     count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp, count(*) FILTER (WHERE label = 1 AND NOT score > 0.5) AS fn FROM t),
m AS (SELECT *, tp + tn + fp + fn AS n, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1, tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy FROM m)
SELECT 'Retained' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support, accuracy FROM f
UNION ALL SELECT 'Churned', p1, r1, f1, s1, accuracy FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, accuracy FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n, accuracy FROM f
