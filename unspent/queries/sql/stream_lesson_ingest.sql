WITH $today, $models
SELECT DISTINCT lesson_id, student_id, booking_ts, hours_booked, booking_date FROM lessons
