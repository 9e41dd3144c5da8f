-- Every order and seller against all of the seller's reviews that existed at the purchase.
, pairs AS (SELECT DISTINCT order_id, seller_id FROM fact_order_items),
scores AS (SELECT p.seller_id, r.review_creation_date AS created, r.review_score FROM fact_reviews r JOIN pairs p USING (order_id))
SELECT o.order_id, p.seller_id, o.order_purchase_timestamp, count(s.review_score) AS prior_reviews, avg(s.review_score) AS prior_mean_score
FROM fact_orders o JOIN pairs p USING (order_id)
LEFT JOIN scores s ON s.seller_id = p.seller_id AND s.created < o.order_purchase_timestamp
GROUP BY ALL
