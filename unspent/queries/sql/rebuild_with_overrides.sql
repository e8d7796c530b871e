WITH runs AS (SELECT DATE '2026-05-01' AS as_of, DATE '9999-12-31' AS loaded_by, 30 AS cycle_days),
$models
SELECT payment_id, ends_on AS cycle_end, cycle_status, least(age, 29) AS days_elapsed,
       booked AS hours_booked_so_far, breakage_hours, breakage_usd
FROM valued
