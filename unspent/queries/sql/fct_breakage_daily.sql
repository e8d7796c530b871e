WITH $today, $models
SELECT payment_id, snapshot_date, status AS cycle_status, day AS days_elapsed,
       so_far AS hours_booked_so_far, pace AS daily_burn_rate, method AS estimation_method,
       breakage_hours, breakage_usd,
       round(0.2 * least(so_far, hours) * price, 2) AS commission_usd,
       round((0.2 * least(so_far, hours) + breakage_hours) * price, 2) AS total_revenue_usd
FROM snapshots
