-- Each user's mean distance from the ratings of the businesses reviewed.
WITH gaps AS (
    SELECT user_id, abs(r.stars - b.stars) AS gap
    FROM review_train r JOIN business_train b USING (business_id)
    WHERE isfinite(b.stars)
)
SELECT user_id, count(gap) AS n_reviews, avg(gap) AS deviation
FROM reviewers LEFT JOIN gaps USING (user_id)
GROUP BY user_id
