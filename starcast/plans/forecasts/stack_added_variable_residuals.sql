-- Residuals of the stars and of each stack input, given the other input.
WITH roles AS (
    SELECT business_id,
           stars,
           unnest(['sentiment', 'mean_pred']) AS feature,
           unnest([sentiment, mean_pred]) AS x,
           unnest([mean_pred, sentiment]) AS other
    FROM {{ideal_stack_inputs}}
)
SELECT business_id,
       feature,
       stars - regr_intercept(stars, other) OVER fit - regr_slope(stars, other) OVER fit * other AS stars_residual,
       x - regr_intercept(x, other) OVER fit - regr_slope(x, other) OVER fit * other AS feature_residual
FROM roles
WINDOW fit AS (PARTITION BY feature)
