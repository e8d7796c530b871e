WITH $one_day_missed, $models, $appended_snapshots
SELECT payment_id, snapshot_date, as_of AS run_date, so_far AS hours_booked_so_far, breakage_hours
FROM appended
