-- group_sum: see the query of the same name in strata.plans.steps.
SELECT seller_id, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight
FROM order_items_raw GROUP BY seller_id
