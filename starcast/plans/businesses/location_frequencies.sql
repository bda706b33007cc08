-- Cities and neighborhoods ranked by their businesses.
WITH places AS (
    SELECT 'city' AS field, city AS value FROM {{all_businesses}}
    UNION ALL SELECT 'neighborhood', neighborhood FROM {{all_businesses}}
)
SELECT field,
       value,
       count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) AS rank_no
FROM places
WHERE value <> ''
GROUP BY field, value
