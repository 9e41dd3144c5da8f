-- seller_lead_time: see the query of the same name in strata.plans.delivery.
, seller_pairs AS (
    SELECT order_id, seller_id, min(shipping_limit_date) AS limit_date FROM fact_order_items GROUP BY order_id, seller_id
),
seller_handovers AS (
    SELECT p.seller_id, p.limit_date, o.order_delivered_carrier_date,
           date_diff('second', o.order_approved_at, o.order_delivered_carrier_date) AS secs
    FROM seller_pairs p JOIN fact_orders o ON p.order_id = o.order_id
)
SELECT seller_id, count(*) AS orders,
       CAST(sum(secs) AS DOUBLE) / count(*) / 3600.0 AS mean_handover_hours,
       CAST(max(secs) AS DOUBLE) / 3600.0 AS max_handover_hours,
       count(*) FILTER (WHERE order_delivered_carrier_date > limit_date) AS late_handovers,
       count(*) FILTER (WHERE order_delivered_carrier_date > limit_date) / count(*) AS late_handover_rate
FROM seller_handovers GROUP BY seller_id
