-- Bigram and trigram counts per star class, without stop words.
SELECT stars, term AS phrase, n_words, n
FROM {{content_term_counts}}
WHERE n_words > 1
