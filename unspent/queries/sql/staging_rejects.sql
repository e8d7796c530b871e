WITH delivered(table_name, load_date, id, student_id, happened, amount) AS (
    SELECT 'raw_students', load_date, student_id, student_id, join_ts, 1 FROM raw_students
    UNION ALL
    SELECT 'raw_payments', load_date, payment_id, student_id, payment_ts, price_per_hour_usd
    FROM raw_payments
    UNION ALL
    SELECT 'raw_lessons', load_date, lesson_id, student_id, booking_ts, hours_booked
    FROM raw_lessons
)
SELECT table_name, load_date,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN student_id IS NULL THEN 'missing_student'
            WHEN happened IS NULL THEN 'missing_time'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN amount <= 0 THEN 'non_positive_amount'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count
FROM delivered
GROUP BY ALL
