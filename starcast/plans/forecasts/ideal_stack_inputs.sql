-- The rated businesses with their reviews' true mean stars, which also stands in for a missing tip sentiment.
WITH reviewed AS (
    SELECT business_id, avg(stars) AS mean_pred FROM review_train WHERE stars BETWEEN 1 AND 5 GROUP BY business_id
),
tipped AS (
    SELECT business_id, count(*) AS n_tips FROM tips GROUP BY business_id
)
SELECT business_id,
       stars,
       mean_pred,
       coalesce(sentiment, mean_pred) AS sentiment,
       review_count,
       coalesce(n_tips, 0) AS tip_count
FROM business_train
JOIN reviewed USING (business_id)
LEFT JOIN tipped USING (business_id)
LEFT JOIN {{business_tip_sentiment}} USING (business_id)
WHERE isfinite(stars)
