-- Businesses and mean stars per map cell, everywhere and in the busiest city.
WITH busiest AS (
    SELECT city FROM {{all_businesses}} WHERE city <> '' GROUP BY city ORDER BY count(*) DESC, city LIMIT 1
),
scoped AS (
    SELECT 'all' AS scope, 4 AS cells_per_degree, * FROM business_train
    UNION ALL SELECT 'top_city', 64, * FROM business_train SEMI JOIN busiest USING (city)
)
SELECT scope,
       floor(latitude * cells_per_degree)::BIGINT AS lat_cell,
       floor(longitude * cells_per_degree)::BIGINT AS lon_cell,
       count(*) AS n,
       avg(stars) AS mean_stars
FROM scoped
WHERE isfinite(stars) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
