-- top_products_per_category: see the query of the same name in strata.plans.
, s AS (
    SELECT pc.category, oi.product_id, COUNT(*) AS items, SUM(CAST(oi.price AS DECIMAL(18,2))) AS revenue
    FROM fact_order_items oi JOIN product_categories pc ON oi.product_id = pc.product_id
    GROUP BY pc.category, oi.product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY items DESC, revenue DESC, product_id) AS rank FROM s)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, items, CAST(revenue AS DOUBLE) AS revenue
FROM r WHERE rank <= 5
