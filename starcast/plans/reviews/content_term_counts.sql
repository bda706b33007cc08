-- Runs of one to three words without a stop word, counted per star class.
WITH masked AS (
    SELECT row_id, stars, pos, CASE WHEN word NOT IN (SELECT word FROM stop_words) THEN word END AS word
    FROM {{review_words}}
    WHERE stars BETWEEN 1 AND 5
),
runs AS (
    SELECT stars, word AS w1, lead(word) OVER review AS w2, lead(word, 2) OVER review AS w3
    FROM masked
    WINDOW review AS (PARTITION BY row_id ORDER BY pos)
),
terms AS (
    SELECT stars, unnest([1, 2, 3]) AS n_words, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS term
    FROM runs
)
SELECT stars, n_words, term, count(*) AS n
FROM terms
WHERE term IS NOT NULL
GROUP BY ALL
