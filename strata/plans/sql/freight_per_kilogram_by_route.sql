-- freight_per_kilogram_by_route: see the query of the same name in strata.plans.sales.
, route_lines AS (
    SELECT l.seller_id, s.customer_state, l.product_id, l.freight_value
    FROM lines l JOIN order_states s ON l.customer_id = s.customer_id
),
route_weights AS (SELECT DISTINCT product_id, product_weight_g FROM dim_products WHERE product_weight_g > 0)
SELECT d.seller_state, r.customer_state, count(*) AS lines,
       CAST(sum(CAST(r.freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight,
       sum(w.product_weight_g) / 1000.0 AS weight_kg,
       CAST(sum(CAST(r.freight_value AS DECIMAL(18,2))) AS DOUBLE) / (sum(w.product_weight_g) / 1000.0) AS freight_per_kg
FROM route_lines r JOIN route_weights w ON r.product_id = w.product_id JOIN dim_sellers d ON r.seller_id = d.seller_id
GROUP BY d.seller_state, r.customer_state
