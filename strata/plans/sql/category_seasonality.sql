-- category_seasonality: see the query of the same name in strata.plans.sales.
, seasonal AS (
    SELECT c.category, month(o.order_purchase_timestamp) AS calendar_month,
           sum(CAST(i.price AS DECIMAL(18,2))) AS revenue
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    JOIN product_categories c ON i.product_id = c.product_id
    GROUP BY 1, 2
)
SELECT category, CAST(calendar_month AS INTEGER) AS calendar_month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) AS share
FROM seasonal
