WITH $today, $models
SELECT day AS days_elapsed, count(*) AS snapshots,
       round(100 * sum(breakage_usd) / count(breakage_usd))::BIGINT * 0.01 AS avg_breakage_usd,
       day < 27 AS is_estimate
FROM snapshots
GROUP BY ALL
