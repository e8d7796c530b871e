WITH $one_week_missed, $models,
merged AS (
    SELECT payment_id,
           last(cycle_status ORDER BY as_of) AS stored_status,
           last(booked ORDER BY as_of) AS stored_hours,
           first((booked > hours) IS TRUE ORDER BY as_of) AS stored_flag,
           last(total_revenue_usd ORDER BY as_of) AS stored_revenue_usd
    FROM valued
    WHERE age <= 28 OR as_of = (SELECT min(as_of) FROM runs)
    GROUP BY payment_id
)
SELECT payment_id, if(stored_status IS NULL, 'insert', 'update') AS action, cycle_status,
       booked AS hours_booked_so_far, (booked > hours) IS TRUE AS is_overbooked,
       stored_revenue_usd, total_revenue_usd AS restated_revenue_usd
FROM valued LEFT JOIN merged USING (payment_id)
WHERE as_of = (SELECT max(as_of) FROM runs)
  AND (stored_status IS NULL OR stored_status != cycle_status OR stored_hours != booked
       OR stored_flag != is_overbooked)
