, h AS (SELECT customer_id, max(transaction_date) AS last FROM valid
        WHERE transaction_date >= DATE '2026-01-01' - INTERVAL 90 DAY AND transaction_date < DATE '2026-01-01' GROUP BY customer_id)
SELECT m.customer_id, coalesce(date_diff('day', h.last, DATE '2026-01-01') < 60, false) AS is_active
FROM master m LEFT JOIN h USING (customer_id)
