WITH $one_week_missed, $models
SELECT truth.payment_id,
       CASE WHEN kept.payment_id IS NULL THEN 'missing'
            WHEN NOT kept.closed THEN 'stuck_open'
            WHEN kept.booked != truth.booked THEN 'hours_changed' END AS problem,
       kept.booked AS stored_hours, truth.booked AS true_hours
FROM used truth
LEFT JOIN used kept ON kept.payment_id = truth.payment_id AND kept.as_of < truth.as_of
WHERE truth.as_of = DATE '2026-04-17' AND truth.age > 28 AND problem IS NOT NULL
