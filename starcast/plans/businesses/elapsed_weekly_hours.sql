-- The time that each business is really open per week.
SELECT source, business_id, count(*)::INTEGER AS open_days, sum(elapsed_minutes) / 60 AS hours
FROM {{opening_intervals}}
GROUP BY source, business_id
