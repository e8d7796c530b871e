WITH $today, $models,
staged(table_name, key_id, load_date, content) AS (
    SELECT 'raw_students', student_id, load_date,
           [join_ts::TEXT, country_code, acquisition_channel, persona, first_subject]
    FROM staged_students
    UNION ALL
    SELECT 'raw_payments', payment_id, load_date,
           [student_id::TEXT, payment_ts::TEXT, hours::TEXT, price::TEXT]
    FROM staged_payments
    UNION ALL
    SELECT 'raw_lessons', lesson_id, load_date,
           [student_id::TEXT, booking_ts::TEXT, hours_booked::TEXT]
    FROM lessons
)
SELECT table_name, key_id, count(*) AS copies, count(DISTINCT content) AS versions,
       min(load_date) AS first_loaded, max(load_date) AS last_loaded, versions > 1 AS is_conflict
FROM staged
GROUP BY table_name, key_id
HAVING copies > 1
