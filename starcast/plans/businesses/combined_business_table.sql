-- All businesses with a filled neighborhood and a single category.
WITH donors AS (
    SELECT postal_code, first(neighborhood ORDER BY source = 'test', row_id, business_id) AS donated
    FROM {{all_businesses}}
    WHERE neighborhood <> '' AND postal_code <> ''
    GROUP BY postal_code
),
named AS (
    SELECT *,
           string_split(translate(categories, '[]''', ''), ',') AS pieces,
           array_to_string(list_transform(pieces, lambda piece: ltrim(piece, ' ')), ' ') AS joined,
           regexp_replace(regexp_replace(joined, '\s+Restaurants', ''), 'Restaurants\s+', '') AS shortened
    FROM {{all_businesses}}
)
SELECT source,
       business_id,
       nullif(city, '') AS city,
       nullif(state, '') AS state,
       nullif(postal_code, '') AS postal_code,
       coalesce(nullif(neighborhood, ''), donated, 'Unknown') AS neighborhood,
       nullif(regexp_replace(regexp_replace(shortened, '\s+Food', ''), 'Food\s+', ''), '') AS category,
       review_count,
       stars
FROM named LEFT JOIN donors USING (postal_code)
