-- Residual, leverage and influence in the regression of stars on weekly hours.
WITH fits AS (
    SELECT business_id,
           w.hours,
           stars,
           regr_intercept(stars, w.hours) OVER () + regr_slope(stars, w.hours) OVER () * w.hours AS fitted,
           1 / count(*) OVER () + (w.hours - avg(w.hours) OVER ()) ** 2 / regr_sxx(stars, w.hours) OVER () AS leverage
    FROM {{business_weekly_hours}} w JOIN business_train USING (business_id)
    WHERE source = 'train' AND isfinite(stars)
),
spread AS (
    SELECT *, sum((stars - fitted) ** 2) OVER () / (count(*) OVER () - 2) AS variance FROM fits
)
SELECT business_id,
       hours,
       stars,
       fitted,
       stars - fitted AS residual,
       leverage,
       residual / sqrt(variance * (1 - leverage)) AS std_residual,
       std_residual ** 2 * leverage / (2 * (1 - leverage)) AS cooks_distance
FROM spread
