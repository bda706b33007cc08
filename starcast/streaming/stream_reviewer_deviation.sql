-- The deviation of the users with a counted review, once all reviews have arrived.
SELECT *
FROM {{reviewer_deviation}}
WHERE n_reviews > 0
