-- Which attributes are mostly missing, single-valued among the complete rows, or worth keeping.
WITH cells AS (
    SELECT row_id, attribute, nullif(cell, '') AS level
    FROM attributes_train UNPIVOT INCLUDE NULLS (cell FOR attribute IN (COLUMNS(* EXCLUDE (row_id))))
),
weighed AS (
    SELECT *, avg((level IS NULL)::INTEGER) OVER (PARTITION BY attribute) > 0.5 AS mostly_missing FROM cells
),
marked AS (
    SELECT *, bool_and(mostly_missing OR level IS NOT NULL) OVER (PARTITION BY row_id) AS complete FROM weighed
)
SELECT attribute,
       count(*) - count(level) AS n_missing,
       count(DISTINCT level) AS n_levels,
       count(DISTINCT level) FILTER (complete) AS n_levels_complete,
       count(*) FILTER (complete) AS n_complete,
       CASE
           WHEN mostly_missing THEN 'mostly_missing'
           WHEN n_levels_complete < 2 THEN 'single_valued'
           ELSE 'keep'
       END AS verdict
FROM marked
GROUP BY attribute, mostly_missing
