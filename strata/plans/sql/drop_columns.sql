-- drop_columns: see the query of the same name in strata.plans.steps.
SELECT * FROM orders_coded
