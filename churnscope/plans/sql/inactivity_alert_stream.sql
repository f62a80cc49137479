, d AS (SELECT DISTINCT customer_id, transaction_date AS p FROM valid),
n AS (SELECT customer_id, p, lead(p) OVER (PARTITION BY customer_id ORDER BY p) AS q FROM d)
SELECT customer_id, p AS last_purchase, CAST(p + INTERVAL 31 DAY AS DATE) AS alert_date, q AS returned_on
FROM n WHERE (q IS NULL OR q > p + INTERVAL 31 DAY) AND p + INTERVAL 31 DAY <= (SELECT max(p) FROM d)
