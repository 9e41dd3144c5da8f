-- customer_order_gaps: see the query of the same name in strata.plans.
SELECT customer_unique_id, order_id, order_purchase_timestamp,
       lag(order_id) OVER w AS previous_order_id,
       date_diff('microsecond', lag(order_purchase_timestamp) OVER w, order_purchase_timestamp) / 86400000000.0
           AS days_since_previous
FROM person_orders
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
