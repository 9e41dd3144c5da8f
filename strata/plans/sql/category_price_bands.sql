-- category_price_bands: see the query of the same name in strata.plans.sales.
SELECT c.category,
       CASE WHEN i.price < 50 THEN '0-50' WHEN i.price < 100 THEN '50-100' WHEN i.price < 200 THEN '100-200'
            WHEN i.price < 500 THEN '200-500' WHEN i.price IS NOT NULL THEN '500+' END AS band,
       count(*) AS lines, CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM fact_order_items i JOIN product_categories c ON i.product_id = c.product_id
GROUP BY 1, 2
