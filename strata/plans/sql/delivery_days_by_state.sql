-- delivery_days_by_state: see the query of the same name in strata.plans.
SELECT s.customer_state, COUNT(*) AS orders, AVG(d.delivery_days) AS mean_days,
       median(d.delivery_days) AS median_days
FROM delivered d JOIN order_states s ON d.customer_id = s.customer_id GROUP BY s.customer_state
