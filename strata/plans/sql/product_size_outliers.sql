-- product_size_outliers: see the query of the same name in strata.plans.sales.
, sized AS (
    SELECT DISTINCT product_id, product_category_name_english AS category, product_weight_g, product_length_cm,
           product_height_cm, product_width_cm
    FROM dim_products WHERE product_category_name_english IS NOT NULL
),
size_values AS (
    SELECT product_id, category, 'length_cm' AS dimension, product_length_cm AS value FROM sized
    UNION ALL SELECT product_id, category, 'height_cm', product_height_cm FROM sized
    UNION ALL SELECT product_id, category, 'width_cm', product_width_cm FROM sized
),
size_medians AS (
    SELECT category, dimension, median(value) AS median FROM size_values WHERE value IS NOT NULL
    GROUP BY category, dimension
),
size_deviations AS (
    SELECT v.*, m.median, abs(v.value - m.median) AS dev
    FROM size_values v JOIN size_medians m ON v.category = m.category AND v.dimension = m.dimension
    WHERE v.value IS NOT NULL
),
size_mads AS (SELECT category, dimension, median(dev) AS mad FROM size_deviations GROUP BY category, dimension)
SELECT d.product_id, d.category, d.dimension, d.value, d.median, a.mad, d.dev / a.mad AS deviations
FROM size_deviations d JOIN size_mads a ON d.category = a.category AND d.dimension = a.dimension
WHERE a.mad > 0 AND d.dev / a.mad > 5.0
