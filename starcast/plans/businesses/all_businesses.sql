-- The rated and the unrated businesses together.
SELECT 'train' AS source, * FROM business_train
UNION ALL BY NAME
SELECT 'test' AS source, * FROM business_test
