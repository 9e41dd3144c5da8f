-- delivery_promise_accuracy_by_state: see the query of the same name in strata.plans.delivery.
SELECT s.customer_state,
       date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))
           AS days_late,
       count(DISTINCT o.order_id) AS orders
FROM fact_orders o JOIN order_states s ON o.customer_id = s.customer_id
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
