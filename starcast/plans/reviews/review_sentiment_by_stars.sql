-- Box-plot figures of review sentiment per star class.
WITH scored AS (
    SELECT stars, sentiment FROM {{review_sentiment}} WHERE stars BETWEEN 1 AND 5
),
quartiles AS (
    SELECT stars, quantile_cont(sentiment, [0.25, 0.5, 0.75]) AS q, 1.5 * (q[3] - q[1]) + 1e-9 AS reach
    FROM scored
    GROUP BY stars
),
fenced AS (
    SELECT *, sentiment BETWEEN q[1] - reach AND q[3] + reach AS inside FROM scored JOIN quartiles USING (stars)
)
SELECT stars,
       count(*) AS n,
       q[1] AS q1,
       q[2] AS median,
       q[3] AS q3,
       min(sentiment) FILTER (inside) AS whisker_low,
       max(sentiment) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY stars, q
