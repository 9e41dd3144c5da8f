-- group_count_distinct: see the query of the same name in strata.plans.steps.
SELECT seller_id, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_items_raw GROUP BY seller_id
