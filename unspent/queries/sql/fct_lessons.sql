WITH $today, $models,
cover AS (
    SELECT d.student_id, booking_date, count(*) AS covering,
           max({'at': payment_ts, 'id': payment_id, 'day': paid_on, 'price': price}) AS latest
    FROM (SELECT DISTINCT student_id, booking_date FROM lessons) d
    JOIN cycles c ON c.student_id = d.student_id AND booking_date BETWEEN paid_on AND ends_on
    GROUP BY ALL
)
SELECT lesson_id, student_id, booking_date, hours_booked, coalesce(covering, 0) AS covering_cycles,
       latest.id AS payment_id, (booking_date - latest.day)::INT AS day_in_cycle,
       round(hours_booked * latest.price, 2) AS lesson_value_usd
FROM lessons LEFT JOIN cover USING (student_id, booking_date)
