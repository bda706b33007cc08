-- The metrics of always guessing four stars, and of reading stars off the lexicon.
WITH guesses AS (
    SELECT business_id,
           stars,
           unnest(['constant', 'lexicon']) AS run,
           unnest([4, least(5, greatest(1, 3 + floor(coalesce(sentiment, 0) + 0.5)))]) AS guess
    FROM {{measured_reviews}}
),
class_shares AS (
    SELECT stars AS guess, count(*) / sum(count(*)) OVER () AS share FROM guesses GROUP BY stars
),
of_reviews AS (
    SELECT run,
           count(*)::DOUBLE AS n_reviews,
           avg((guess = stars)::INTEGER) AS accuracy,
           avg((guess - stars) ** 2) AS review_mse,
           1 - (1 - accuracy) / nullif(1 - avg(coalesce(share, 0)), 0) AS kappa
    FROM guesses LEFT JOIN class_shares USING (guess)
    GROUP BY run
),
of_businesses AS (
    SELECT run,
           avg((mean_guess - stars) ** 2) AS business_mse,
           count(*)::DOUBLE AS n_businesses,
           (SELECT count(*) FROM business_train WHERE isfinite(stars)) - count(*)::DOUBLE AS n_unpredicted
    FROM (SELECT run, business_id, avg(guess) AS mean_guess FROM guesses GROUP BY ALL)
    JOIN business_train USING (business_id)
    WHERE isfinite(stars)
    GROUP BY run
)
SELECT run, metric, value
FROM (FROM of_reviews JOIN of_businesses USING (run))
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (run))))
