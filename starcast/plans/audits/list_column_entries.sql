-- One row per entry of the list-valued columns.
WITH lists AS (
    SELECT 'categories' AS list_name, business_id AS owner_id, categories AS listed FROM business_train
    UNION ALL SELECT 'friends', user_id, friends FROM reviewers
    UNION ALL SELECT 'elite', user_id, elite FROM reviewers
    UNION ALL SELECT 'time_slots', business_id, time_slots FROM checkins
),
pieces AS (
    SELECT *, regexp_extract_all(translate(listed, '[]''', ''), '[^, ](?:[^,]*[^, ])?') AS entries FROM lists
)
SELECT list_name, owner_id, generate_subscripts(entries, 1)::INTEGER AS pos, unnest(entries) AS entry
FROM pieces
