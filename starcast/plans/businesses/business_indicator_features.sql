-- Level codes and indicator positions, learned from the rated businesses.
WITH attributes AS (
    SELECT 'train' AS source, * EXCLUDE (stars) FROM {{clean_business_attributes}}
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM attributes_test WHERE COLUMNS(* EXCLUDE (business_id)) <> ''
),
wide AS (
    SELECT * EXCLUDE (postal_code, neighborhood, review_count, stars)
    FROM {{combined_business_table}} LEFT JOIN attributes USING (source, business_id)
),
cells AS (
    SELECT * FROM wide UNPIVOT (level FOR column_name IN (COLUMNS(* EXCLUDE (source, business_id))))
),
levels AS (
    SELECT column_name,
           level,
           row_number() OVER (PARTITION BY column_name ORDER BY level)::INTEGER AS level_code,
           row_number() OVER (ORDER BY column_name, level)::INTEGER AS indicator_no
    FROM (SELECT DISTINCT column_name, level FROM cells WHERE source = 'train')
),
contrasts AS (
    SELECT indicator_no, row_number() OVER (ORDER BY indicator_no)::INTEGER AS contrast_no
    FROM levels
    WHERE level_code > 1
)
SELECT source, business_id, column_name, level, level_code, indicator_no, contrast_no
FROM cells LEFT JOIN levels USING (column_name, level) LEFT JOIN contrasts USING (indicator_no)
