-- The rated businesses that lack a core attribute.
SELECT business_id, count(*)::INTEGER AS n_missing, string_agg(attribute, ' ' ORDER BY attribute) AS missing_attributes
FROM {{attached_attributes}} UNPIVOT INCLUDE NULLS (level FOR attribute IN (COLUMNS(* EXCLUDE (business_id, stars))))
WHERE coalesce(level, '') = ''
GROUP BY business_id
