WITH $today, $models,
outcomes AS (
    SELECT student_type, least((100 * booked)::BIGINT // (10 * hours), 10)::INT AS usage_band,
           EXISTS (FROM cycles later
                   WHERE later.student_id = u.student_id
                     AND later.paid_on - u.paid_on BETWEEN 28 AND 34) AS came_back
    FROM used u
    WHERE hours > 0 AND age >= 34
)
SELECT student_type, usage_band, count(*) AS cycles, count(*) FILTER (came_back) AS renewed,
       avg(came_back::INT) AS renewal_rate
FROM outcomes
GROUP BY ALL
