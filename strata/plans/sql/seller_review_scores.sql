-- seller_review_scores: see the query of the same name in strata.plans.
, os AS (SELECT DISTINCT order_id, seller_id FROM fact_order_items),
x AS (SELECT DISTINCT os.seller_id, r.review_id, r.review_score FROM fact_reviews r JOIN os ON r.order_id = os.order_id)
SELECT seller_id, COUNT(*) AS reviews, AVG(review_score) AS mean_score,
       COUNT(*) FILTER (WHERE review_score <= 2) / COUNT(*) AS low_share FROM x GROUP BY seller_id
