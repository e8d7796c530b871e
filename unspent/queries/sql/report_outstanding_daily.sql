WITH $today, $models
SELECT report_date AS snapshot_date, count(payment_id) AS open_cycles,
       coalesce(sum(breakage_usd), 0) AS estimated_usd
FROM report_dates LEFT JOIN snapshots s ON s.snapshot_date = report_date AND day < 27
GROUP BY ALL
