WITH $three_days, $models
SELECT payment_id, min(as_of) AS first_run, max(as_of) AS last_run,
       last(cycle_status ORDER BY as_of) AS cycle_status,
       last(booked ORDER BY as_of) AS hours_booked_so_far,
       last(breakage_hours ORDER BY as_of) AS breakage_hours,
       first(coalesce(booked > hours, false) ORDER BY as_of) AS is_overbooked
FROM valued
WHERE age <= 28 OR as_of = (SELECT min(as_of) FROM runs)
GROUP BY payment_id
