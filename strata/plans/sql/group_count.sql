-- group_count: see the query of the same name in strata.plans.steps.
SELECT product_id, seller_id, count(*) AS lines, count(price) AS priced_lines
FROM order_items_raw GROUP BY product_id, seller_id
