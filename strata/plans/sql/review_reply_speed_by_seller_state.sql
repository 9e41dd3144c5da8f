-- review_reply_speed_by_seller_state: see the query of the same name in strata.plans.reviews.
, reply_pairs AS (
    SELECT DISTINCT r.review_id, d.seller_state,
           date_diff('second', r.review_creation_date, r.review_answer_timestamp) AS secs
    FROM fact_reviews r JOIN fact_order_items i ON r.order_id = i.order_id JOIN dim_sellers d ON i.seller_id = d.seller_id
    WHERE r.review_creation_date IS NOT NULL AND r.review_answer_timestamp IS NOT NULL
)
SELECT seller_state, count(*) AS reviews,
       CAST(sum(secs) AS DOUBLE) / count(*) / 3600.0 AS mean_hours,
       median(secs) / 3600.0 AS median_hours
FROM reply_pairs GROUP BY seller_state
