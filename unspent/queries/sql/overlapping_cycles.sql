WITH $today, $models
SELECT c.payment_id, c.student_id, p.payment_id AS previous_payment_id,
       (c.paid_on - p.paid_on)::INT AS gap_days, coalesce(sum(hours_booked), 0) AS shared_hours,
       c.paid_on = p.paid_on AND c.price = p.price AND c.hours IS NOT DISTINCT FROM p.hours
           AS is_double_charge
FROM cycles c
JOIN cycles p ON p.student_id = c.student_id AND p.cycle_number = c.cycle_number - 1
LEFT JOIN cycle_lessons l ON l.payment_id = c.payment_id AND booking_date <= p.ends_on
WHERE c.paid_on - p.paid_on < 28
GROUP BY ALL
