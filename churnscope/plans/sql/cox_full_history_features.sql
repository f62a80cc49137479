, b AS (SELECT customer_id, count(*) AS n, date_diff('day', max(transaction_date), DATE '2026-01-01') AS rec,
        date_diff('day', min(transaction_date), DATE '2026-01-01') AS age, avg(amount) AS mon, coalesce(stddev_samp(amount), 0) AS sd,
        count(*) FILTER (WHERE date_diff('day', transaction_date, DATE '2026-01-01') <= 30) AS r30,
        count(*) FILTER (WHERE date_diff('day', transaction_date, DATE '2026-01-01') > 30 AND date_diff('day', transaction_date, DATE '2026-01-01') <= 60) AS p30
      FROM valid WHERE transaction_date < DATE '2026-01-01' GROUP BY customer_id)
SELECT customer_id, CAST(rec AS DOUBLE) AS recency, CAST(n - 1 AS DOUBLE) AS frequency, mon AS monetary,
  CAST((CASE WHEN rec < 15 THEN 5 WHEN rec < 30 THEN 4 WHEN rec < 60 THEN 3 WHEN rec < 90 THEN 2 ELSE 1 END)
     + (CASE WHEN n - 1 >= 10 THEN 5 WHEN n - 1 >= 5 THEN 4 WHEN n - 1 >= 3 THEN 3 WHEN n - 1 >= 1 THEN 2 ELSE 1 END)
     + (CASE WHEN mon >= 100 THEN 5 WHEN mon >= 50 THEN 4 WHEN mon >= 25 THEN 3 WHEN mon >= 10 THEN 2 ELSE 1 END) AS DOUBLE) AS RFM_score,
  (n - 1) / (age + 1.0) AS purchase_frequency_rate, CAST(r30 AS DOUBLE) AS recent_30d_frequency, CAST(r30 - p30 AS DOUBLE) AS frequency_trend,
  CAST(r30 - p30 < 0 AS DOUBLE) AS is_declining, sd / (mon + 1e-6) AS cv_spending
FROM b
