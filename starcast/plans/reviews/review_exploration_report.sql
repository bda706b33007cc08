-- Length, sentiment and votes per star class.
SELECT stars,
       count(*) AS n_reviews,
       count(*) FILTER (n_words > 0) AS n_with_words,
       avg(n_words) FILTER (n_words > 0) AS mean_length,
       count(sentiment) AS n_with_sentiment,
       avg(sentiment) AS mean_sentiment,
       count(*) FILTER (cool <> 0) AS n_cool,
       count(*) FILTER (useful <> 0) AS n_useful
FROM {{measured_reviews}}
GROUP BY stars
