-- Stated against derived opening hours, per source.
SELECT source,
       count(*) AS n_businesses,
       count(*) FILTER (b.hours <> '') AS n_stated,
       count(open_days) AS n_derived,
       count(*) FILTER (b.hours <> '' AND open_days IS NULL) AS n_lost,
       count(*) FILTER (open_days < len(string_split(b.hours, ','))) AS n_partial,
       n_stated = n_derived AS counts_match
FROM {{all_businesses}} b LEFT JOIN {{business_weekly_hours}} USING (source, business_id)
GROUP BY source
