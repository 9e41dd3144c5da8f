-- dedup_by_key: see the query of the same name in strata.plans.steps.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id NULLS LAST, order_status NULLS LAST,
           order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST, order_delivered_carrier_date NULLS LAST,
           order_delivered_customer_date NULLS LAST, order_estimated_delivery_date NULLS LAST) AS rn
    FROM orders_raw
) t WHERE rn = 1
