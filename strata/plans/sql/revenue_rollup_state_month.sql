-- revenue_rollup_state_month: see the query of the same name in strata.plans.
, x AS (SELECT l.*, s.customer_state FROM lines l JOIN order_states s ON l.customer_id = s.customer_id)
SELECT CAST(CASE grouping(customer_state, month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       customer_state, month, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM x GROUP BY ROLLUP (customer_state, month)
