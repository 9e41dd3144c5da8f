-- monthly_revenue: see the query of the same name in strata.plans.
SELECT month, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS items,
       CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight
FROM lines GROUP BY month
