-- freight_share_by_category: see the query of the same name in strata.plans.
, x AS (
    SELECT pc.category, COUNT(*) AS items, SUM(CAST(price AS DECIMAL(18,2))) AS price,
           SUM(CAST(freight_value AS DECIMAL(18,2))) AS freight
    FROM fact_order_items oi JOIN product_categories pc ON oi.product_id = pc.product_id GROUP BY pc.category)
SELECT category, items, CAST(price AS DOUBLE) AS price, CAST(freight AS DOUBLE) AS freight,
       CASE WHEN price + freight = 0 THEN NULL ELSE CAST(freight AS DOUBLE) / CAST(price + freight AS DOUBLE) END
           AS freight_share
FROM x
