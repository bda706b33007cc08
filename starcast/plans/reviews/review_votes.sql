-- One row per review and non-null vote count.
SELECT 'cool' AS vote, cool AS votes, stars FROM review_train WHERE cool IS NOT NULL
UNION ALL
SELECT 'useful', useful, stars FROM review_train WHERE useful IS NOT NULL
