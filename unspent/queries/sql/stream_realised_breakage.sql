WITH $today, $models,
on_time AS (
    SELECT payment_id, sum(hours_booked) AS known
    FROM cycles JOIN cycle_lessons l USING (payment_id)
    WHERE l.load_date <= ends_on
    GROUP BY ALL
)
SELECT ends_on AS close_date, count(*) AS closed_cycles, sum(unused_usd) AS realised_usd,
       sum(unused_usd - round(greatest(hours - coalesce(known, 0), 0) * price, 2))
           AS late_correction_usd
FROM used LEFT JOIN on_time USING (payment_id)
WHERE closed
GROUP BY ALL
