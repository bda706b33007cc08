-- Tip count and tip sentiment per business, once all tips have arrived.
SELECT business_id, tip_count, coalesce(n_matched, 0) AS n_matched, sentiment
FROM (SELECT business_id, count(*) AS tip_count FROM tips WHERE business_id IS NOT NULL GROUP BY business_id)
LEFT JOIN {{business_tip_sentiment}} USING (business_id)
