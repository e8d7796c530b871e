WITH $csv_records,
students AS (FROM csv_students WHERE student_id IS NOT NULL AND join_ts IS NOT NULL),
payments AS (
    FROM csv_payments
    WHERE payment_id IS NOT NULL AND student_id IS NOT NULL AND payment_ts IS NOT NULL
      AND price_per_hour_usd > 0
),
lessons AS (
    FROM csv_lessons
    WHERE lesson_id IS NOT NULL AND student_id IS NOT NULL AND booking_ts IS NOT NULL
      AND hours_booked > 0
),
cycles AS (
    SELECT DATE '2026-04-17' - arg_min(payment_ts, line_id)::DATE AS age
    FROM payments GROUP BY payment_id
)
SELECT 'raw_students' AS table_name, count(*) AS row_count FROM csv_students
UNION ALL SELECT 'raw_payments', count(*) FROM csv_payments
UNION ALL SELECT 'raw_lessons', count(*) FROM csv_lessons
UNION ALL SELECT 'stg_students', count(*) FROM students
UNION ALL SELECT 'stg_payments', count(*) FROM payments
UNION ALL SELECT 'stg_lessons', count(*) FROM lessons
UNION ALL SELECT 'dim_students', count(DISTINCT student_id) FROM students
UNION ALL SELECT 'payment_cycles', count(*) FROM cycles
UNION ALL SELECT 'fct_payments', count(*) FROM cycles
UNION ALL SELECT 'fct_breakage_daily', coalesce(sum(least(age + 1, 28)), 0)::BIGINT
FROM cycles WHERE age >= 0
