-- multiway_join: see the query of the same name in strata.plans.steps.
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, i.order_item_id, i.price
FROM orders_raw o JOIN customers_raw c ON o.customer_id = c.customer_id JOIN order_items_raw i ON o.order_id = i.order_id
