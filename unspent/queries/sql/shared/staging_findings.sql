SELECT 'stg_students', MAP {
    'student_id unique': count(DISTINCT student_id) FILTER (copies > 1),
    'student_id not_null': count(*) - count(student_id),
    'join_ts not_null': count(*) - count(join_ts)}
FROM (SELECT *, count(*) OVER (PARTITION BY student_id) AS copies FROM staged_students)
UNION ALL
SELECT 'stg_payments', MAP {
    'payment_id unique': count(DISTINCT payment_id) FILTER (copies > 1),
    'payment_id not_null': count(*) - count(payment_id),
    'student_id not_null': count(*) - count(student_id),
    'payment_ts not_null': count(*) - count(payment_ts),
    'payment_date not_null': count(*) - count(paid_on),
    'hours_purchased not_null': count(*) - count(hours),
    'price_per_hour_usd not_null': count(*) - count(price),
    'hours_purchased in_range': count(*) FILTER (hours < 4 OR hours > 20),
    'price_per_hour_usd positive': count(*) FILTER (price <= 0)}
FROM (SELECT *, count(*) OVER (PARTITION BY payment_id) AS copies FROM staged_payments)
UNION ALL
SELECT 'stg_lessons', MAP {
    'lesson_id unique': count(DISTINCT lesson_id) FILTER (copies > 1),
    'lesson_id not_null': count(*) - count(lesson_id),
    'student_id not_null': count(*) - count(student_id),
    'booking_date not_null': count(*) - count(booking_date),
    'hours_booked not_null': count(*) - count(hours_booked),
    'hours_booked positive': count(*) FILTER (hours_booked <= 0)}
FROM (SELECT *, count(*) OVER (PARTITION BY lesson_id) AS copies FROM lessons)
