, act AS (SELECT b.customer_id, m.signup_date, m.true_lifetime_days, b.last_transaction_date,
       CAST(date_diff('day', b.last_transaction_date, DATE '2025-12-31') AS INTEGER) AS recency, b.frequency, b.total_amount, b.avg_amount,
       CAST(date_diff('day', m.signup_date, b.last_transaction_date) AS INTEGER) AS days_active
FROM (SELECT customer_id, max(transaction_date) AS last_transaction_date, count(*) AS frequency, sum(amount) AS total_amount, avg(amount) AS avg_amount
      FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY customer_id) b
LEFT JOIN master m ON m.customer_id = b.customer_id), g AS (SELECT *, CASE WHEN true_lifetime_days > 0 AND true_lifetime_days <= 30 THEN '0-30' WHEN true_lifetime_days > 30 AND true_lifetime_days <= 60 THEN '31-60'
 WHEN true_lifetime_days > 60 AND true_lifetime_days <= 90 THEN '61-90' WHEN true_lifetime_days > 90 AND true_lifetime_days <= 150 THEN '91-150'
 WHEN true_lifetime_days > 150 AND true_lifetime_days <= 250 THEN '151-250' WHEN true_lifetime_days > 250 AND true_lifetime_days <= 365 THEN '251-365' END AS lifetime_group FROM act),
s AS (SELECT lifetime_group, 'recency' AS column_name, CAST(recency AS DOUBLE) AS v FROM g
      UNION ALL SELECT lifetime_group, 'total_amount', total_amount FROM g),
f AS (SELECT * FROM s WHERE lifetime_group IS NOT NULL AND v IS NOT NULL),
q AS (SELECT lifetime_group, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM f GROUP BY 1, 2)
SELECT f.lifetime_group, f.column_name, count(*) AS n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM f JOIN q USING (lifetime_group, column_name) GROUP BY f.lifetime_group, f.column_name, q.q1, q.median, q.q3
