SELECT strftime(transaction_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS buyers, count(*) AS purchases, sum(amount) AS revenue
FROM valid GROUP BY 1
