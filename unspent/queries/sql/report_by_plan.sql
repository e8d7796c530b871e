WITH $today, $models
SELECT hours AS hours_purchased, count(*) AS closed_cycles,
       round(100 * sum(least(booked, hours)) / count(*))::BIGINT * 0.01 AS avg_booked_hours,
       round(100 * sum(unused) / count(*))::BIGINT * 0.01 AS avg_breakage_hours
FROM used
WHERE closed
GROUP BY ALL
