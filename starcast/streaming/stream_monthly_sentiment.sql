-- Volume, length and sentiment per month and star class, once all reviews have arrived.
SELECT date_trunc('month', review_date)::DATE AS month_start,
       stars,
       count(*) AS n_reviews,
       sum(n_words)::BIGINT AS n_words,
       avg(sentiment) AS mean_sentiment
FROM {{measured_reviews}}
WHERE review_date IS NOT NULL
GROUP BY ALL
