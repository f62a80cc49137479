SELECT customer_id, transaction_date, amount, CASE WHEN transaction_date < DATE '2026-01-01' THEN 'history' ELSE 'future' END AS period
FROM valid WHERE transaction_date >= DATE '2026-01-01' - INTERVAL 90 DAY AND transaction_date < DATE '2026-01-01' + INTERVAL 60 DAY
