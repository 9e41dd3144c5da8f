-- delivery_times: see the query of the same name in strata.plans.
SELECT order_id,
       date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 3600000000.0 AS approval_hours,
       date_diff('microsecond', order_purchase_timestamp, order_delivered_carrier_date) / 86400000000.0 AS carrier_days,
       date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
       date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0 AS estimate_days,
       CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late
FROM fact_orders WHERE order_status_id = 6
