-- The rated businesses that state all core attributes.
SELECT *
FROM {{attached_attributes}}
WHERE isfinite(stars) AND COLUMNS(* EXCLUDE (business_id, stars)) <> ''
