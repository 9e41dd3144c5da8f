-- Reviews per seller and purchase month, beside the month before that has any.
, monthly AS (
    SELECT s.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
           count(*) AS reviews, avg(r.review_score) AS mean_score
    FROM fact_reviews r JOIN fact_orders o USING (order_id)
    JOIN (SELECT DISTINCT order_id, seller_id FROM fact_order_items) s USING (order_id)
    GROUP BY ALL
)
SELECT a.seller_id, a.month, a.reviews, a.mean_score, b.month AS previous_month, a.mean_score - b.mean_score AS score_change
FROM monthly a LEFT JOIN monthly b ON b.seller_id = a.seller_id
 AND b.month = (SELECT max(c.month) FROM monthly c WHERE c.seller_id = a.seller_id AND c.month < a.month)
