-- review_score_by_category: see the query of the same name in strata.plans.
, oc AS (
    SELECT DISTINCT oi.order_id, pc.category FROM fact_order_items oi JOIN product_categories pc ON oi.product_id = pc.product_id),
x AS (SELECT DISTINCT oc.category, r.review_id, r.review_score FROM fact_reviews r JOIN oc ON r.order_id = oc.order_id)
SELECT category, COUNT(*) AS reviews, AVG(review_score) AS mean_score,
       COUNT(*) FILTER (WHERE review_score <= 2) / COUNT(*) AS low_share FROM x GROUP BY category
