-- daily_revenue_running_total: see the query of the same name in strata.plans.
, daily AS (
    SELECT day, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS revenue
    FROM lines GROUP BY day)
SELECT day, CAST(revenue AS DOUBLE) AS revenue,
       CAST(SUM(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           AS running_revenue
FROM daily
