WITH $today, $models
SELECT paid_on AS cycle_start, cycle_status, count(*) AS payments,
       coalesce(sum(plan_value), 0) AS plan_value_usd, sum(booked) AS hours_booked,
       sum(round(commission, 2)) AS commission_usd
FROM used
WHERE paid_on BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY ALL
