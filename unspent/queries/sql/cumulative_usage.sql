WITH $today, $models
SELECT payment_id, snapshot_date, 27 - day AS days_remaining,
       so_far - lag(so_far, 1, 0) OVER (PARTITION BY payment_id ORDER BY day) AS hours_booked_today,
       so_far AS hours_booked_so_far, greatest(hours - so_far, 0) AS hours_remaining,
       coalesce(so_far >= hours, false) AS is_fully_booked,
       coalesce(so_far > hours, false) AS is_overbooked
FROM days
