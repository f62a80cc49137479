, rfm AS (SELECT customer_id, CAST(date_diff('day', max(transaction_date), DATE '2026-01-01') AS INTEGER) AS recency, count(*) AS frequency,
       avg(amount) AS monetary, sum(amount) AS total_spent, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       CAST(date_diff('day', min(transaction_date), DATE '2026-01-01') AS INTEGER) AS customer_age_days
FROM valid WHERE transaction_date < DATE '2026-01-01' GROUP BY customer_id), rk AS (SELECT customer_id, recency, frequency, monetary, count(*) OVER () AS n,
       row_number() OVER (ORDER BY recency, customer_id) AS kr, row_number() OVER (ORDER BY frequency, customer_id) AS kf,
       row_number() OVER (ORDER BY monetary, customer_id) AS km FROM rfm),
rs AS (SELECT customer_id, recency, frequency, monetary,
       6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (kr - 1) + n - 2) // (n - 1)) END AS R_rank,
       CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (kf - 1) + n - 2) // (n - 1)) END AS F_score,
       CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (km - 1) + n - 2) // (n - 1)) END AS M_score FROM rk), e AS (SELECT quantile_cont(recency, 0.2) AS e1, quantile_cont(recency, 0.4) AS e2, quantile_cont(recency, 0.6) AS e3, quantile_cont(recency, 0.8) AS e4 FROM rfm),
vs AS (SELECT rs.customer_id, rs.recency, rs.frequency, rs.monetary,
       CASE WHEN e1 < e2 AND e2 < e3 AND e3 < e4 THEN 5 - (CAST(e1 < rs.recency AS INTEGER) + CAST(e2 < rs.recency AS INTEGER) + CAST(e3 < rs.recency AS INTEGER) + CAST(e4 < rs.recency AS INTEGER)) END AS R_score,
       rs.F_score, rs.M_score FROM rs, e),
vsc AS (SELECT *, R_score + F_score + M_score AS RFM_score FROM vs), seg AS (SELECT customer_id, RFM_score,
  CASE WHEN R_score IS NULL OR F_score IS NULL THEN NULL
       WHEN R_score >= 4 AND F_score >= 4 THEN 'Champions' WHEN R_score >= 4 AND F_score >= 2 THEN 'Loyal' WHEN R_score >= 4 THEN 'Promising'
       WHEN R_score = 3 AND F_score >= 3 THEN 'Potential Loyalist' WHEN R_score = 3 THEN 'New Customers'
       WHEN R_score = 2 AND F_score >= 3 THEN 'At Risk' WHEN R_score = 2 THEN 'About to Sleep'
       WHEN F_score >= 3 THEN 'Cannot Lose Them' ELSE 'Hibernating' END AS segment FROM vsc),
segs AS (SELECT customer_id, RFM_score, segment, CASE WHEN RFM_score IS NULL THEN NULL ELSE CAST(RFM_score >= 12 AS INTEGER) END AS is_high_value,
  CASE WHEN segment IS NULL THEN NULL ELSE CAST(segment IN ('About to Sleep', 'At Risk', 'Hibernating', 'Cannot Lose Them') AS INTEGER) END AS is_at_risk FROM seg), lab AS (SELECT customer_id, CAST(date_diff('day', max(transaction_date), DATE '2026-01-01') > 60 AS INTEGER) AS churn_60d FROM valid WHERE transaction_date <= DATE '2026-01-01' GROUP BY customer_id), j AS (SELECT segs.segment, lab.churn_60d FROM segs JOIN lab USING (customer_id))
SELECT segment, count(*) AS customers, sum(churn_60d) AS churned, sum(churn_60d) / count(*) AS churn_rate FROM j GROUP BY segment
UNION ALL SELECT 'ALL', count(*), sum(churn_60d), sum(churn_60d) / count(*) FROM j
