WITH $today, $models,
steps AS (
    SELECT *, lead(hours) OVER (PARTITION BY student_id ORDER BY cycle_number) AS to_hours
    FROM used
    WHERE hours > 0
)
SELECT hours AS from_hours, to_hours, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY hours) AS move_share,
       avg(unused / hours) AS avg_breakage_rate
FROM steps
WHERE closed
GROUP BY hours, to_hours
