-- review_response_time: see the query of the same name in strata.plans.
, r AS (
    SELECT review_score, date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600000000.0 AS hours
    FROM fact_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT review_score, COUNT(*) AS reviews, AVG(hours) AS mean_hours, MAX(hours) AS max_hours,
       COUNT(*) FILTER (WHERE hours < 0) AS negative FROM r GROUP BY review_score
