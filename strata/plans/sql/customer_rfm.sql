-- customer_rfm: see the query of the same name in strata.plans.
, x AS (
    SELECT o.customer_unique_id, o.order_id, o.order_purchase_timestamp, oi.price, oi.freight_value
    FROM person_orders o JOIN fact_order_items oi ON o.order_id = oi.order_id)
SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
       CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE),
            (SELECT CAST(max(order_purchase_timestamp) AS DATE) + 1 FROM fact_orders)) AS INTEGER) AS recency_days,
       COUNT(DISTINCT order_id) AS frequency,
       CAST(SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS monetary
FROM x GROUP BY customer_unique_id
