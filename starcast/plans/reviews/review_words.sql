-- Every word of every rated business's review, with its place.
WITH documents AS (
    SELECT row_id, stars, regexp_extract_all(lower(regexp_replace(text, '[\r\n]', '', 'g')), '[\p{L}\p{N}]+') AS words
    FROM review_train
)
SELECT row_id, stars, generate_subscripts(words, 1) AS pos, unnest(words) AS word
FROM documents
