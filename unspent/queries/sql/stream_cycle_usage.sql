WITH $today, $models
SELECT payment_id, student_id, paid_on AS cycle_start, booked AS hours_booked_so_far, lessons_count,
       unused AS hours_remaining
FROM used
