, p AS (SELECT * FROM purchases), s AS (SELECT * FROM shoppers)
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, 100.0 * (count(*) - count(customer_id)) / count(*) AS null_pct FROM p
UNION ALL SELECT 'purchases', 'transaction_date', count(*), count(*) - count(transaction_date), 100.0 * (count(*) - count(transaction_date)) / count(*) FROM p
UNION ALL SELECT 'purchases', 'amount', count(*), sum(CASE WHEN amount IS NULL OR isnan(amount) THEN 1 ELSE 0 END), 100.0 * sum(CASE WHEN amount IS NULL OR isnan(amount) THEN 1 ELSE 0 END) / count(*) FROM p
UNION ALL SELECT 'purchases', 'loaded_at', count(*), count(*) - count(loaded_at), 100.0 * (count(*) - count(loaded_at)) / count(*) FROM p
UNION ALL SELECT 'shoppers', 'customer_id', count(*), count(*) - count(customer_id), 100.0 * (count(*) - count(customer_id)) / count(*) FROM s
UNION ALL SELECT 'shoppers', 'signup_date', count(*), count(*) - count(signup_date), 100.0 * (count(*) - count(signup_date)) / count(*) FROM s
UNION ALL SELECT 'shoppers', 'true_lifetime_days', count(*), count(*) - count(true_lifetime_days), 100.0 * (count(*) - count(true_lifetime_days)) / count(*) FROM s
UNION ALL SELECT 'shoppers', 'last_purchase_date', count(*), count(*) - count(last_purchase_date), 100.0 * (count(*) - count(last_purchase_date)) / count(*) FROM s
