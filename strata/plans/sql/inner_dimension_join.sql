-- inner_dimension_join: see the query of the same name in strata.plans.steps.
SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, i.price
FROM order_items_raw i JOIN products_raw p ON i.product_id = p.product_id
