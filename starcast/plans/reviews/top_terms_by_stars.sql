-- The 20 commonest terms of each length per star class.
SELECT stars,
       n_words,
       row_number() OVER (PARTITION BY stars, n_words ORDER BY n DESC, term)::INTEGER AS rank_no,
       term,
       n
FROM {{content_term_counts}}
QUALIFY rank_no <= 20
