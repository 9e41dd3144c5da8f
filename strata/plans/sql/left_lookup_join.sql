-- left_lookup_join: see the query of the same name in strata.plans.steps.
SELECT p.product_id, p.product_category_name, t.product_category_name_english
FROM products_raw p LEFT JOIN product_category_translation_raw t ON p.product_category_name = t.product_category_name
