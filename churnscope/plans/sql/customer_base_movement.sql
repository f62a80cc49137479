, m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(transaction_date)) FROM valid),
                                      (SELECT date_trunc('month', max(transaction_date)) FROM valid), INTERVAL 1 MONTH)) AS mon),
f AS (SELECT customer_id, min(transaction_date) AS first FROM valid GROUP BY customer_id),
a AS (SELECT DISTINCT mon, customer_id FROM m JOIN valid ON transaction_date BETWEEN last_day(mon) - INTERVAL 60 DAY AND last_day(mon)),
c AS (SELECT mon, count(a.customer_id) AS closing FROM m LEFT JOIN a USING (mon) GROUP BY mon),
g AS (SELECT a.mon, count(*) FILTER (WHERE date_trunc('month', first) = a.mon) AS fresh,
             count(*) FILTER (WHERE date_trunc('month', first) < a.mon AND b.customer_id IS NULL) AS back
      FROM a JOIN f USING (customer_id) LEFT JOIN a b ON b.customer_id = a.customer_id AND b.mon = a.mon - INTERVAL 1 MONTH GROUP BY a.mon),
l AS (SELECT a.mon + INTERVAL 1 MONTH AS mon, count(*) AS lost FROM a LEFT JOIN a b ON b.customer_id = a.customer_id AND b.mon = a.mon + INTERVAL 1 MONTH
      WHERE b.customer_id IS NULL GROUP BY a.mon)
SELECT strftime(mon, '%Y-%m') AS month, coalesce(lag(closing) OVER (ORDER BY mon), 0) AS opening, coalesce(fresh, 0) AS new_customers,
       coalesce(back, 0) AS won_back, coalesce(lost, 0) AS lost, closing, coalesce(lost, 0) / nullif(lag(closing) OVER (ORDER BY mon), 0) AS churn_rate
FROM c LEFT JOIN g USING (mon) LEFT JOIN l USING (mon)
