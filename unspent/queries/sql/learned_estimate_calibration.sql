WITH $today, $models,
points AS (
    SELECT day, 100 * greatest(hours - so_far, 0) / (100 * hours) AS x, unused / hours AS y
    FROM days
    WHERE closed AND hours > 0 AND day < 27
),
lines AS (
    SELECT day, if(count(DISTINCT x) = 1, 0, regr_slope(y, x)) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM points
    GROUP BY day
)
SELECT day AS days_elapsed, count(*) AS cycles, intercept, slope,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM points JOIN lines USING (day)
GROUP BY ALL
