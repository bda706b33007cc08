-- Check-in sums per business, null unless every slot has a readable count.
WITH bodies AS (
    SELECT business_id, translate(nullif(time_slots, ''), '[]''', '') AS body FROM checkins
),
slots AS (
    SELECT business_id, trim(regexp_extract(unnest(string_split(body, ',')), '[^:]*$'), ' ') AS visits FROM bodies
),
sums AS (
    SELECT business_id, sum(try_cast(visits AS BIGINT))::BIGINT AS total, count(*) AS n_slots
    FROM slots
    GROUP BY business_id
    HAVING bool_and(regexp_full_match(visits, '[0-9]{1,9}'))
)
SELECT business_id, if(body = '', 0, total - n_slots) AS total_checkins, if(body = '', 0, total) AS raw_checkins
FROM bodies LEFT JOIN sums USING (business_id)
