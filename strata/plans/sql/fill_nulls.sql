-- fill_nulls: see the query of the same name in strata.plans.steps.
SELECT review_id, order_id, review_score,
       coalesce(review_comment_title, 'no comment') AS review_comment_title,
       coalesce(review_comment_message, 'no comment') AS review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews_raw
