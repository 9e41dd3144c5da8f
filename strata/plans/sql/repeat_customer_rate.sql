-- repeat_customer_rate: see the query of the same name in strata.plans.
, p AS (SELECT customer_unique_id, COUNT(DISTINCT order_id) AS n FROM person_orders GROUP BY 1)
SELECT COUNT(*) AS persons, COUNT(*) FILTER (WHERE n >= 2) AS repeat_persons,
       COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_rate FROM p
