-- Business ids that the business table which should hold them lacks.
WITH mentions AS (
    SELECT 'review_train' AS table_name, business_id FROM review_train ANTI JOIN business_train USING (business_id)
    UNION ALL SELECT 'review_test', business_id FROM review_test ANTI JOIN business_test USING (business_id)
    UNION ALL SELECT 'tips', business_id FROM tips ANTI JOIN {{all_businesses}} USING (business_id)
    UNION ALL SELECT 'checkins', business_id FROM checkins ANTI JOIN {{all_businesses}} USING (business_id)
)
SELECT table_name,
       business_id,
       count(*) AS n_rows,
       business_id IN (SELECT business_id FROM {{all_businesses}}) AS listed_elsewhere
FROM mentions
WHERE business_id IS NOT NULL
GROUP BY table_name, business_id
