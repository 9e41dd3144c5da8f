-- state_flow_matrix: see the query of the same name in strata.plans.
SELECT d.seller_state, s.customer_state, COUNT(*) AS items, COUNT(DISTINCT l.order_id) AS orders,
       CAST(SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM lines l JOIN order_states s ON l.customer_id = s.customer_id JOIN dim_sellers d ON l.seller_id = d.seller_id
GROUP BY d.seller_state, s.customer_state
