-- One row per well-formed span of the opening-hours lists.
WITH listed AS (
    SELECT source, business_id, regexp_extract_all(hours, '''[A-Za-z]+day \d\d?:\d\d?-\d\d?:\d\d?''') AS spans
    FROM {{all_businesses}}
),
spans AS (
    SELECT source, business_id, generate_subscripts(spans, 1)::INTEGER AS pos, unnest(spans) AS span FROM listed
),
clocks AS (
    SELECT *, regexp_extract_all(span, '\d+')::INTEGER[] AS clock FROM spans
)
SELECT source,
       business_id,
       pos,
       regexp_extract(span, '[A-Za-z]+') AS day_name,
       clock[1] AS open_hour,
       clock[2] AS open_minute,
       clock[3] AS close_hour,
       clock[4] AS close_minute,
       coalesce(nullif((60 * (clock[3] - clock[1]) + clock[4] - clock[2] + 14400) % 1440, 0), 1440) AS elapsed_minutes
FROM clocks
