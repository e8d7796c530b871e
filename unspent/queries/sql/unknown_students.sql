WITH $today, $models,
paid AS (
    SELECT student_id, count(*) AS payments, sum(plan_value) AS plan_value, min(paid_on) AS seen
    FROM payments GROUP BY ALL
),
booked AS (
    SELECT student_id, count(*) AS lessons, sum(hours_booked) AS hours, min(booking_date) AS seen
    FROM lessons GROUP BY ALL
)
SELECT student_id, coalesce(payments, 0) AS payments, coalesce(plan_value, 0) AS plan_value_usd,
       coalesce(lessons, 0) AS lessons, coalesce(hours, 0) AS hours_booked,
       least(paid.seen, booked.seen) AS first_seen
FROM paid FULL JOIN booked USING (student_id)
WHERE student_id NOT IN (SELECT student_id FROM students)
