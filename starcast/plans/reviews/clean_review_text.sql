-- Review text without line breaks and ASCII punctuation.
SELECT row_id,
       regexp_replace(regexp_replace(text, '[\r\n]', '', 'g'), '[ -/:-@\[-`{-~]+', ' ', 'g') AS clean_text,
       coalesce(len(regexp_extract_all(clean_text, '[\p{L}\p{N}]+')), 0)::INTEGER AS n_words
FROM review_train
