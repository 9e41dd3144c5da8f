-- drop_nulls_subset: see the query of the same name in strata.plans.steps.
SELECT * FROM order_reviews_raw
WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
