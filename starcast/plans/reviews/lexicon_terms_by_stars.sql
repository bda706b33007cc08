-- Counts of the polar words, and of the bigrams that hold one, per star class.
WITH polar AS (SELECT word FROM sentiment_lexicon WHERE score <> 0)
SELECT stars, term, n_words, n
FROM {{content_term_counts}}
WHERE n_words <= 2 AND (string_split(term, ' ')[1] IN (FROM polar) OR string_split(term, ' ')[-1] IN (FROM polar))
