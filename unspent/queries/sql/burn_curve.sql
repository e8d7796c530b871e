WITH $today, $models
SELECT hours AS hours_purchased, student_type, day AS days_elapsed, count(*) AS cycles,
       avg(least(so_far / hours, 1)) AS avg_used_share,
       count(*) FILTER (so_far = 0) AS not_started,
       count(*) FILTER (so_far >= hours) AS fully_booked
FROM days
WHERE closed AND hours > 0
GROUP BY ALL
