-- payment_mix: see the query of the same name in strata.plans.
SELECT payment_type_id, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS value,
       CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE)
           / (SELECT CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) FROM fact_payments) AS share
FROM fact_payments GROUP BY payment_type_id
