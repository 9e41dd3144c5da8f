-- top_categories_per_month: see the query of the same name in strata.plans.
, s AS (
    SELECT l.month, pc.category, SUM(CAST(l.price AS DECIMAL(18,2))) AS revenue
    FROM lines l JOIN product_categories pc ON l.product_id = pc.product_id
    WHERE pc.category IS NOT NULL GROUP BY l.month, pc.category),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, category) AS rank FROM s)
SELECT month, CAST(rank AS INTEGER) AS rank, category, CAST(revenue AS DOUBLE) AS revenue FROM r WHERE rank <= 3
