-- top_sellers_by_state: see the query of the same name in strata.plans.
, s AS (
    SELECT d.seller_state, oi.seller_id, SUM(CAST(oi.price AS DECIMAL(18,2))) AS revenue, COUNT(*) AS items
    FROM fact_order_items oi JOIN dim_sellers d ON oi.seller_id = d.seller_id GROUP BY d.seller_state, oi.seller_id),
r AS (SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id) AS rank FROM s)
SELECT seller_state, CAST(rank AS INTEGER) AS rank, seller_id, CAST(revenue AS DOUBLE) AS revenue, items
FROM r WHERE rank <= 10
