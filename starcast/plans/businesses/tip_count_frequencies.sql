-- Listed businesses per number of tips.
WITH counted AS (
    SELECT source, count(tips.business_id) AS tip_count
    FROM {{all_businesses}} b LEFT JOIN tips ON tips.business_id = b.business_id
    GROUP BY source, b.business_id
)
SELECT source, tip_count, count(*) AS n_businesses
FROM counted
GROUP BY source, tip_count
