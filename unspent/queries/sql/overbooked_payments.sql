WITH $today, $models,
running AS (
    SELECT payment_id, lesson_id, booking_date,
           sum(hours_booked) OVER (PARTITION BY payment_id ORDER BY booking_ts, lesson_id) AS so_far
    FROM cycle_lessons
)
SELECT payment_id, student_id, hours AS hours_purchased, booked AS hours_booked,
       booked - hours AS excess_hours, round((booked - hours) * price, 2) AS excess_usd,
       arg_min(lesson_id, so_far) AS crossing_lesson_id, min(booking_date) AS crossing_date
FROM used JOIN running USING (payment_id)
WHERE hours > 0 AND so_far > hours
GROUP BY ALL
