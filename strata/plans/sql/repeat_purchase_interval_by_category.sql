-- repeat_purchase_interval_by_category: see the query of the same name in strata.plans.customers.
, repeat_buys AS (
    SELECT DISTINCT p.customer_unique_id, c.category, p.order_id, p.order_purchase_timestamp
    FROM person_orders p JOIN fact_order_items i ON p.order_id = i.order_id
    JOIN product_categories c ON i.product_id = c.product_id
    WHERE c.category IS NOT NULL
),
repeat_gaps AS (
    SELECT category,
           date_diff('microsecond', lag(order_purchase_timestamp) OVER (
               PARTITION BY customer_unique_id, category ORDER BY order_purchase_timestamp, order_id),
               order_purchase_timestamp) AS gap_us
    FROM repeat_buys
)
SELECT category, count(*) AS repeats,
       CAST(sum(gap_us) AS DOUBLE) / count(*) / 86400000000.0 AS mean_days,
       median(gap_us) / 86400000000.0 AS median_days
FROM repeat_gaps WHERE gap_us IS NOT NULL GROUP BY category
