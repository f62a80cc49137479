SELECT 'purchases' AS table_name, 'amount' AS column_name, count(amount) AS count, avg(amount) AS mean, stddev_samp(amount) AS std,
       min(amount) AS min, quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS q50, quantile_cont(amount, 0.75) AS q75, max(amount) AS max
FROM valid
UNION ALL
SELECT 'shoppers', 'true_lifetime_days', count(true_lifetime_days), avg(true_lifetime_days), stddev_samp(true_lifetime_days),
       min(true_lifetime_days), quantile_cont(true_lifetime_days, 0.25), quantile_cont(true_lifetime_days, 0.5), quantile_cont(true_lifetime_days, 0.75), max(true_lifetime_days)
FROM master
