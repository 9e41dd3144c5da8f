-- seller_shipping_sla_monthly: see the query of the same name in strata.plans.sales.
, sla_monthly AS (
    SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
           count(*) AS lines,
           count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS late_lines
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    GROUP BY i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE)
)
SELECT seller_id, month, lines, late_lines, late_lines / lines AS late_rate,
       lag(month) OVER (PARTITION BY seller_id ORDER BY month) AS previous_month,
       lag(late_lines / lines) OVER (PARTITION BY seller_id ORDER BY month) AS previous_late_rate
FROM sla_monthly
