WITH $three_days, $models, $appended_snapshots,
merged AS (
    FROM used
    WHERE age <= 28 OR as_of = (SELECT min(as_of) FROM runs)
    QUALIFY as_of = max(as_of) OVER (PARTITION BY payment_id)
),
stored(table_name, cycle_start, cycle_status, hours, usd) AS (
    SELECT 'fct_payments', paid_on, cycle_status, booked, unused_usd FROM merged
    UNION ALL
    SELECT 'fct_breakage_daily', paid_on, status, so_far, breakage_usd FROM appended
    UNION ALL
    SELECT 'payment_cycles', paid_on, cycle_status, NULL, NULL FROM merged
)
SELECT table_name, cycle_start, cycle_status, count(*) AS row_count, sum(hours) AS booked_hours,
       sum(usd) FILTER (cycle_status = 'closed') AS actual_breakage_usd
FROM stored
GROUP BY table_name, cycle_start, cycle_status
