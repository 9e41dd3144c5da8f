-- orders_moving_average: see the query of the same name in strata.plans.
, per_day AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS day, COUNT(*) AS orders FROM fact_orders GROUP BY 1),
calendar AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT min(day) AS lo, max(day) AS hi FROM per_day) s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d))
SELECT c.day, coalesce(p.orders, 0) AS orders,
       AVG(coalesce(p.orders, 0)) OVER (ORDER BY c.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM calendar c LEFT JOIN per_day p ON c.day = p.day
