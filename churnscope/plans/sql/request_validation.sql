, r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM score_requests) WHERE rn = 1),
e AS (SELECT request_id, endpoint, customer_id,
        CASE WHEN endpoint = 'predict_churn' THEN coalesce(horizon_days, 60) END AS horizon_days,
        CASE WHEN endpoint = 'estimate_clv' THEN coalesce(method, 'bgnbd') END AS method,
        CASE WHEN endpoint = 'estimate_clv' THEN coalesce(horizon_months, 12) END AS horizon_months,
        CASE WHEN endpoint = 'rank_customers_for_retention' THEN coalesce(top_k, 100) END AS top_k,
        CASE WHEN endpoint = 'rank_customers_for_retention' THEN coalesce(strategy, 'high_clv_high_churn') END AS strategy
      FROM r)
SELECT e.request_id, e.endpoint, e.customer_id,
  CASE WHEN (horizon_days IS NOT NULL AND NOT horizon_days BETWEEN 1 AND 365)
         OR (horizon_months IS NOT NULL AND NOT horizon_months BETWEEN 1 AND 36)
         OR (top_k IS NOT NULL AND NOT top_k BETWEEN 1 AND 10000)
         OR (method IS NOT NULL AND method NOT IN ('bgnbd', 'survival'))
         OR (strategy IS NOT NULL AND strategy NOT IN ('high_clv_high_churn', 'high_churn', 'low_p_alive'))
         OR (endpoint IN ('score_customer', 'predict_churn', 'predict_survival', 'estimate_clv') AND e.customer_id IS NULL)
         OR endpoint NOT IN ('score_customer', 'predict_churn', 'predict_survival', 'estimate_clv', 'rank_customers_for_retention') THEN 422
       WHEN endpoint <> 'rank_customers_for_retention' AND m.customer_id IS NULL THEN 404 ELSE 200 END AS status,
  horizon_days, method, horizon_months, top_k, strategy
FROM e LEFT JOIN master m ON m.customer_id = e.customer_id
