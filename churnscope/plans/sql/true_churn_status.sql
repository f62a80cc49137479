SELECT customer_id, CAST(signup_date + CAST(true_lifetime_days AS INTEGER) AS DATE) AS end_date,
       CAST(signup_date + CAST(true_lifetime_days AS INTEGER) < DATE '2025-12-31' AS INTEGER) AS true_churn
FROM master
