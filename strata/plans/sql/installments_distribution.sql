-- installments_distribution: see the query of the same name in strata.plans.
SELECT payment_installments, COUNT(*) AS payments, AVG(payment_value) AS mean_value,
       CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS value
FROM fact_payments WHERE payment_type_id = 3 GROUP BY payment_installments
