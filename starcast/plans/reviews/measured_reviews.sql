-- The reviews with a star class, each with its number of words and its sentiment.
SELECT r.*, coalesce(n_words, 0) AS n_words, sentiment
FROM review_train r
LEFT JOIN (SELECT row_id, count(*) AS n_words FROM {{review_words}} GROUP BY row_id) USING (row_id)
LEFT JOIN {{review_sentiment}} USING (row_id)
WHERE r.stars BETWEEN 1 AND 5
