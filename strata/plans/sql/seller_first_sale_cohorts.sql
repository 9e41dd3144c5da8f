-- seller_first_sale_cohorts: see the query of the same name in strata.plans.sales.
, seller_months AS (
    SELECT seller_id, month, count(*) AS lines, sum(CAST(price AS DECIMAL(18,2))) AS revenue
    FROM lines GROUP BY seller_id, month
),
seller_first AS (SELECT seller_id, min(month) AS cohort_month FROM seller_months GROUP BY seller_id)
SELECT f.cohort_month, s.month, CAST(date_diff('month', f.cohort_month, s.month) AS INTEGER) AS months_since,
       count(*) AS sellers, CAST(sum(s.lines) AS BIGINT) AS lines, CAST(sum(s.revenue) AS DOUBLE) AS revenue
FROM seller_months s JOIN seller_first f ON s.seller_id = f.seller_id
GROUP BY f.cohort_month, s.month
