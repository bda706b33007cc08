-- Keys that occur more than once within or across the two exports.
WITH reviews AS (
    SELECT 'train' AS source, review_id, user_id, business_id FROM review_train
    UNION ALL SELECT 'test', review_id, user_id, business_id FROM review_test
),
occurrences AS (
    SELECT source, 'business_id' AS key_name, business_id AS key_value FROM {{all_businesses}}
    UNION ALL SELECT source, 'review_id', review_id FROM reviews
    UNION ALL SELECT source, 'user_business', user_id || ' ' || business_id FROM reviews
)
SELECT key_name, key_value, count(*) FILTER (source = 'train') AS n_train, count(*) FILTER (source = 'test') AS n_test
FROM occurrences
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING count(*) > 1
