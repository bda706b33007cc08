-- The mean lexicon score of each review's words.
SELECT row_id, stars, count(*) AS n_matched, avg(score) AS sentiment
FROM {{review_words}} JOIN sentiment_lexicon USING (word) ANTI JOIN stop_words USING (word)
GROUP BY row_id, stars
