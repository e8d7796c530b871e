WITH $today, $models
SELECT booking_date, country_code, count(*) AS lessons, sum(hours_booked) AS hours_booked,
       count(*) FILTER (load_date > booking_date) AS late_lessons
FROM lessons LEFT JOIN students USING (student_id)
GROUP BY ALL
