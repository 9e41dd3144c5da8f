-- review_duplicate_messages: see the query of the same name in strata.plans.
, n AS (
    SELECT lower(trim(regexp_replace(review_comment_message, '\s+', ' ', 'g'))) AS message, review_id, order_id
    FROM order_reviews_raw WHERE review_id IS NOT NULL AND review_comment_message IS NOT NULL)
SELECT message, COUNT(DISTINCT review_id) AS reviews, COUNT(DISTINCT order_id) AS orders
FROM n WHERE message <> '' GROUP BY message HAVING COUNT(DISTINCT review_id) >= 2
