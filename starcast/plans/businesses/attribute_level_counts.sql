-- How often each attribute takes each value.
SELECT attribute, level, count(*) AS n
FROM attributes_train UNPIVOT (level FOR attribute IN (COLUMNS(* EXCLUDE (row_id))))
WHERE level <> ''
GROUP BY attribute, level
