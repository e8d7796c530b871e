WITH $today, $models,
daily AS (
    SELECT report_date AS close_date, count(payment_id) AS closed_cycles,
           coalesce(sum(unused_usd), 0) AS realised_usd
    FROM report_dates LEFT JOIN used ON ends_on = report_date
    GROUP BY ALL
)
SELECT *, round(sum(realised_usd) OVER week / count(*) OVER week)::BIGINT AS rolling_7_usd
FROM daily
WINDOW week AS (ORDER BY close_date ROWS 6 PRECEDING)
