-- cast_timestamps: see the query of the same name in strata.plans.steps.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(review_creation_date, '%Y-%m-%d') END AS review_creation_date,
       CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(review_answer_timestamp, '%Y-%m-%d') END AS review_answer_timestamp
FROM order_reviews_raw
