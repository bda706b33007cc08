-- The tokens that are no stop words, with their place among all of a review's tokens.
WITH documents AS (
    SELECT row_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*') AS tokens FROM review_train
),
occurrences AS (
    SELECT row_id, generate_subscripts(tokens, 1)::INTEGER AS pos, unnest(tokens) AS word FROM documents
)
SELECT row_id, pos, word
FROM occurrences ANTI JOIN stop_words USING (word)
