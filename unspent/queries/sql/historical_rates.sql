WITH $today, $models
SELECT hours AS plan_size, count(*) AS closed_cycles, plan_rate AS avg_breakage_rate,
       overall_rate AS overall_avg_breakage_rate
FROM rated
WHERE closed
GROUP BY ALL
