-- review_score_after_late_delivery: see the query of the same name in strata.plans.reviews.
SELECT date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))
           AS days_late,
       count(DISTINCT o.order_id) AS orders, count(*) AS reviews, avg(r.review_score) AS mean_score
FROM fact_reviews r JOIN fact_orders o ON r.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
