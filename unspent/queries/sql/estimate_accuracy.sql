WITH $today, $models
SELECT day AS days_elapsed, method, count(*) AS snapshots,
       avg(breakage_usd - unused_usd) AS mean_error_usd,
       avg(abs(breakage_usd - unused_usd)) AS mean_abs_error_usd
FROM snapshots
WHERE closed AND hours > 0 AND day < 27
GROUP BY ALL
