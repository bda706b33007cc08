-- Listed spans and weekly hours of the businesses that have a span.
SELECT source,
       business_id,
       row_number() OVER (PARTITION BY source ORDER BY row_id) AS row_no,
       count(*)::INTEGER AS open_days,
       sum(60 * abs(close_hour - open_hour) + abs(close_minute - open_minute)) / 60 AS hours
FROM {{opening_intervals}} JOIN {{all_businesses}} USING (source, business_id)
GROUP BY source, business_id, row_id
