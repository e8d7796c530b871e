WITH $today, $models
SELECT u.payment_id, snapshot_date, u.booked AS fact_hours, so_far AS snapshot_hours,
       if(u.age < 0, 'no_snapshot', 'future_lessons') AS reason
FROM used u LEFT JOIN days d ON d.payment_id = u.payment_id AND day = least(u.age, 27)
WHERE u.age < 0 OR u.booked != so_far
