WITH $today, $models
SELECT snapshot_date, status AS cycle_status, hours AS hours_purchased, count(*) AS payments,
       sum(so_far) AS hours_booked, coalesce(sum(breakage_usd), 0) AS breakage_usd,
       coalesce(sum(plan_value), 0) AS plan_value_usd
FROM snapshots
GROUP BY ALL
