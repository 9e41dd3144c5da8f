-- distinct_buyers_per_category: see the query of the same name in strata.plans.
SELECT pc.category, COUNT(DISTINCT o.customer_unique_id) AS buyers, COUNT(DISTINCT o.order_id) AS orders
FROM fact_order_items oi JOIN product_categories pc ON oi.product_id = pc.product_id
JOIN person_orders o ON oi.order_id = o.order_id GROUP BY pc.category
