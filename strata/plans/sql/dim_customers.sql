-- dim_customers: see the query of the same name in strata.plans.
SELECT * FROM dim_customers
