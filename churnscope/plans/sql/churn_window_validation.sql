, st AS (SELECT customer_id, CAST(date_diff('day', max(transaction_date), DATE '2025-12-31') AS INTEGER) AS recency FROM valid WHERE transaction_date <= DATE '2025-12-31' GROUP BY customer_id), t AS (SELECT customer_id, CAST(signup_date + CAST(true_lifetime_days AS INTEGER) < DATE '2025-12-31' AS INTEGER) AS a FROM master
               WHERE signup_date IS NOT NULL AND true_lifetime_days IS NOT NULL),
j AS (SELECT st.recency, t.a FROM st JOIN t USING (customer_id)),
c AS (SELECT w AS window_days,
        count(*) FILTER (WHERE recency > w AND a = 1) AS tp, count(*) FILTER (WHERE NOT recency > w AND a = 0) AS tn,
        count(*) FILTER (WHERE recency > w AND a = 0) AS fp, count(*) FILTER (WHERE NOT recency > w AND a = 1) AS fn
      FROM j, (VALUES (30), (45), (60), (90)) v(w) GROUP BY w),
m AS (SELECT *, coalesce(100.0 * (tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
        coalesce(100.0 * tp / nullif(tp + fp, 0), 0) AS precision, coalesce(100.0 * tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m
