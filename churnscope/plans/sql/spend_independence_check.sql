, ps AS (SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency,
       CASE WHEN count(*) > 1 THEN sum(day_total) FILTER (WHERE k > 1) / (count(*) - 1) ELSE 0.0 END AS monetary_value
     FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date) AS k
           FROM (SELECT customer_id, transaction_date, sum(amount) AS day_total FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY 1, 2))
     GROUP BY customer_id), r AS (SELECT * FROM ps WHERE frequency > 0 AND monetary_value > 0),
c AS (SELECT CASE WHEN count(*) < 2 OR stddev_samp(frequency) = 0 OR stddev_samp(monetary_value) = 0 THEN NULL
                  ELSE corr(frequency, monetary_value) END AS corr, count(*) AS repeat_buyers FROM r)
SELECT (SELECT count(*) FROM ps) AS buyers, repeat_buyers, repeat_buyers / (SELECT count(*) FROM ps) AS repeat_share, corr,
       coalesce(abs(corr) < 0.3, false) AS passes FROM c
