-- Type, null cells and empty cells of every raw column.
WITH texts AS (
    SELECT 'business_train' AS table_name, COLUMNS(*)::VARCHAR FROM business_train
    UNION ALL BY NAME SELECT 'business_test' AS table_name, COLUMNS(*)::VARCHAR FROM business_test
    UNION ALL BY NAME SELECT 'attributes_train' AS table_name, COLUMNS(*)::VARCHAR FROM attributes_train
    UNION ALL BY NAME SELECT 'review_train' AS table_name, COLUMNS(*)::VARCHAR FROM review_train
    UNION ALL BY NAME SELECT 'review_test' AS table_name, COLUMNS(*)::VARCHAR FROM review_test
    UNION ALL BY NAME SELECT 'tips' AS table_name, COLUMNS(*)::VARCHAR FROM tips
    UNION ALL BY NAME SELECT 'checkins' AS table_name, COLUMNS(*)::VARCHAR FROM checkins
    UNION ALL BY NAME SELECT 'reviewers' AS table_name, COLUMNS(*)::VARCHAR FROM reviewers
),
cells AS (
    SELECT * FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name,
       column_name,
       ordinal_position::INTEGER AS column_no,
       replace(replace(lower(c.data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       count(*) AS n_rows,
       count(*) FILTER (cell IS NULL OR (c.data_type = 'DOUBLE' AND cell IN ('nan', '-nan'))) AS n_null,
       count(*) FILTER (cell = '') AS n_empty,
       (n_null + n_empty) / n_rows AS missing_share
FROM cells JOIN information_schema.columns c USING (table_name, column_name)
GROUP BY table_name, column_name, ordinal_position, c.data_type
