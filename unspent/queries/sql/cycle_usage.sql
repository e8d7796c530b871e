WITH $today, $models
SELECT payment_id, booked AS hours_booked_so_far, lessons_count, last_booking_date,
       unused AS hours_remaining,
       coalesce(booked >= hours, false) AS is_fully_booked,
       coalesce(booked > hours, false) AS is_overbooked,
       round(10000 * booked / nullif(least(age, 27), 0))::BIGINT * 0.0001 AS daily_burn_rate
FROM used
