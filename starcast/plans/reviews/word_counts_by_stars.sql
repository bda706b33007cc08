-- Word counts per star class, without stop words.
SELECT stars, word, count(*) AS n
FROM {{review_words}} ANTI JOIN stop_words USING (word)
WHERE stars BETWEEN 1 AND 5
GROUP BY stars, word
