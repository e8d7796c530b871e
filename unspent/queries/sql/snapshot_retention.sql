WITH $today, $models
SELECT snapshot_date, count(*) AS snapshots, count(*) FILTER (day = 27) AS closed_snapshots,
       sum(so_far) AS hours_booked
FROM days
WHERE snapshot_date >= as_of - 90
GROUP BY ALL
