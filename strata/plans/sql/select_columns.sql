-- select_columns: see the query of the same name in strata.plans.steps.
SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customers_raw
