-- Mean stars at each number of cool votes from 1 to 30.
SELECT level::INTEGER AS cool, count(stars) AS n, avg(stars) AS mean_stars
FROM range(1, 31) levels(level) LEFT JOIN review_train ON review_train.cool = level
GROUP BY level
