-- customer_cohort_retention: see the query of the same name in strata.plans.
, a AS (
    SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
    FROM person_orders),
c AS (SELECT customer_unique_id, min(month) AS cohort FROM a GROUP BY 1),
z AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS "offset", z.cohort_size,
       COUNT(DISTINCT a.customer_unique_id) AS active, COUNT(DISTINCT a.customer_unique_id) / z.cohort_size AS retention
FROM a JOIN c ON a.customer_unique_id = c.customer_unique_id JOIN z ON c.cohort = z.cohort
GROUP BY c.cohort, 2, z.cohort_size
