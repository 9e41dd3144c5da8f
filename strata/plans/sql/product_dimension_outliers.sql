-- product_dimension_outliers: see the query of the same name in strata.plans.sales.
, weighed AS (
    SELECT DISTINCT product_id, product_category_name_english AS category, product_weight_g AS weight_g
    FROM dim_products WHERE product_weight_g IS NOT NULL AND product_category_name_english IS NOT NULL
),
weight_medians AS (SELECT category, median(weight_g) AS median_g FROM weighed GROUP BY category),
weight_deviations AS (
    SELECT w.*, m.median_g, abs(w.weight_g - m.median_g) AS deviation_g
    FROM weighed w JOIN weight_medians m ON w.category = m.category
),
weight_mads AS (SELECT category, median(deviation_g) AS mad_g FROM weight_deviations GROUP BY category)
SELECT d.product_id, d.category, d.weight_g, d.median_g, a.mad_g, d.deviation_g / a.mad_g AS deviations
FROM weight_deviations d JOIN weight_mads a ON d.category = a.category
WHERE a.mad_g > 0 AND d.deviation_g / a.mad_g > 5.0
