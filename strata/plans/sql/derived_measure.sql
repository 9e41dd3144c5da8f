-- derived_measure: see the query of the same name in strata.plans.steps.
SELECT *, price + freight_value AS total_item_value FROM order_items_raw
