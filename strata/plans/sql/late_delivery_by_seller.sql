-- late_delivery_by_seller: see the query of the same name in strata.plans.
, d AS (
    SELECT order_id, CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late
    FROM fact_orders WHERE order_status_id = 6),
s AS (SELECT DISTINCT order_id, seller_id FROM fact_order_items)
SELECT s.seller_id, COUNT(DISTINCT d.order_id) AS delivered_orders,
       COUNT(DISTINCT CASE WHEN d.late THEN d.order_id END) AS late_orders,
       COUNT(DISTINCT CASE WHEN d.late THEN d.order_id END) / COUNT(DISTINCT d.order_id) AS late_rate
FROM s JOIN d ON s.order_id = d.order_id GROUP BY s.seller_id
