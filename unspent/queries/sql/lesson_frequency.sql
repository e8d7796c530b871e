WITH $today, $models,
active AS (
    SELECT student_id, booking_date, count(*) AS lessons, sum(hours_booked) AS hours,
           booking_date - lag(booking_date) OVER (PARTITION BY student_id ORDER BY booking_date)
               AS gap
    FROM lessons
    WHERE booking_date <= DATE '2026-04-17'
    GROUP BY student_id, booking_date
)
SELECT student_id, sum(lessons)::BIGINT AS lessons, sum(hours) AS hours_booked,
       count(*) AS active_days, median(gap) AS median_gap_days, max(gap)::INT AS longest_gap_days,
       (DATE '2026-04-17' - max(booking_date))::INT AS days_since_last
FROM active
GROUP BY ALL
