-- The numeric profile of the users for whom nothing is missing.
WITH profiles AS (
    SELECT user_id, deviation, review_count, average_stars, fans, useful, funny, cool, compliment_cool, compliment_cute,
           compliment_funny, compliment_hot, compliment_list, compliment_more, compliment_note, compliment_photos,
           compliment_plain, compliment_profile, compliment_writer,
           len(regexp_extract_all(elite, '20'))::INTEGER AS elite_count,
           len(regexp_extract_all(friends, '''')) / 2 AS friend_count,
           (DATE '2017-04-22' - member_since)::INTEGER AS day_count
    FROM reviewers JOIN {{reviewer_deviation}} USING (user_id)
    WHERE name <> '' AND elite <> '' AND friends <> ''
)
SELECT *
FROM profiles
WHERE isfinite(COLUMNS(* EXCLUDE (user_id)))
