WITH $today, $models,
spans AS (
    SELECT student_id, min(paid_on) AS first_day, max(ends_on) AS last_day FROM cycles GROUP BY ALL
)
SELECT date_trunc('month', booking_date)::DATE AS booking_month,
       CASE WHEN booking_date < first_day THEN 'before_first_payment'
            WHEN booking_date > last_day THEN 'after_last_cycle'
            WHEN first_day IS NOT NULL THEN 'between_cycles'
            ELSE 'never_paid' END AS cause,
       count(*) AS lessons, count(DISTINCT student_id) AS students,
       sum(hours_booked) AS hours_booked
FROM lessons
ANTI JOIN cycle_lessons USING (student_id, booking_date)
LEFT JOIN spans USING (student_id)
GROUP BY ALL
