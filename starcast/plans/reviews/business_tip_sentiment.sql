-- The mean lexicon score of all tokens in a business's tips.
WITH occurrences AS (
    SELECT business_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*')) AS word
    FROM tips
    WHERE business_id IS NOT NULL
)
SELECT business_id, count(*) AS n_matched, avg(score) AS sentiment
FROM occurrences JOIN sentiment_lexicon USING (word) ANTI JOIN stop_words USING (word)
GROUP BY business_id
