-- seller_monthly_activity: see the query of the same name in strata.plans.
, m AS (
    SELECT seller_id, month, COUNT(*) AS items, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
    FROM lines GROUP BY seller_id, month)
SELECT seller_id, month, items, revenue, lag(month) OVER (PARTITION BY seller_id ORDER BY month) AS previous_month
FROM m
