-- revenue_cube_category_state: see the query of the same name in strata.plans.
, x AS (
    SELECT l.*, s.customer_state, pc.category FROM lines l
    JOIN order_states s ON l.customer_id = s.customer_id JOIN product_categories pc ON l.product_id = pc.product_id)
SELECT grouping(category) = 0 AS by_category, grouping(customer_state) = 0 AS by_state, category, customer_state,
       COUNT(*) AS items, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM x GROUP BY CUBE (category, customer_state)
