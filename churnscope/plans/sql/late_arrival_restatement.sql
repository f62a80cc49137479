, c AS (SELECT unnest([DATE '2025-03-31', DATE '2025-04-30', DATE '2025-05-31', DATE '2025-06-30', DATE '2025-07-31', DATE '2025-08-31',
                       DATE '2025-09-30', DATE '2025-10-31', DATE '2025-11-30', DATE '2025-12-31']) AS snapshot_date),
r AS (SELECT snapshot_date, customer_id, amount, date_diff('day', transaction_date, snapshot_date) AS ago, CAST(loaded_at AS DATE) > snapshot_date AS late
      FROM c JOIN valid ON transaction_date >= snapshot_date - INTERVAL 90 DAY AND transaction_date < snapshot_date),
p AS (SELECT max(value) FILTER (WHERE param = 'intercept') AS b0, max(value) FILTER (WHERE param = 'recency') AS b1,
             max(value) FILTER (WHERE param = 'recent_30d_frequency') AS b2 FROM model_params WHERE model = 'churn_logit'),
k AS (SELECT snapshot_date, customer_id, min(ago) AS rec, count(*) FILTER (WHERE ago <= 30) AS n FROM r WHERE NOT late GROUP BY ALL HAVING min(ago) < 60),
f AS (SELECT snapshot_date, customer_id, min(ago) AS rec, count(*) FILTER (WHERE ago <= 30) AS n FROM r GROUP BY ALL HAVING min(ago) < 60),
j AS (SELECT snapshot_date, k.rec AS kr, f.rec AS fr, 1 / (1 + exp(-(b0 + b1 * k.rec + b2 * k.n))) AS pk, 1 / (1 + exp(-(b0 + b1 * f.rec + b2 * f.n))) AS pf
      FROM f LEFT JOIN k USING (snapshot_date, customer_id), p)
SELECT snapshot_date, (SELECT count(*) FROM r WHERE late AND r.snapshot_date = c.snapshot_date) AS late_rows,
       coalesce((SELECT sum(amount) FROM r WHERE late AND r.snapshot_date = c.snapshot_date), 0) AS late_amount,
       (SELECT count(*) FROM k WHERE k.snapshot_date = c.snapshot_date) AS active_known,
       count(fr) AS active_final, count(fr) - count(kr) AS missed_customers, count(*) FILTER (WHERE kr <> fr) AS recency_changed,
       avg(pk) AS mean_churn_known, avg(pf) FILTER (WHERE kr IS NOT NULL) AS mean_churn_final
FROM c LEFT JOIN j USING (snapshot_date) GROUP BY snapshot_date
