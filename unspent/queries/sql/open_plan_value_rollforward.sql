WITH $today, $models,
plans AS (
    SELECT coalesce(plan_value, 0) AS usd, date_trunc('month', paid_on)::DATE AS sold_in,
           if(closed, date_trunc('month', ends_on)::DATE, DATE '9999-12-01') AS closed_in
    FROM cycles
    WHERE age >= 0
),
months AS (
    SELECT unnest(generate_series(min(sold_in), DATE '2026-04-01', INTERVAL 1 MONTH))::DATE
               AS report_month
    FROM plans
)
SELECT report_month,
       sum(if(sold_in < report_month AND closed_in >= report_month, usd, 0)) AS opening_usd,
       sum(if(sold_in = report_month, usd, 0)) AS sold_usd,
       sum(if(closed_in = report_month, usd, 0)) AS closed_usd,
       sum(if(closed_in > report_month, usd, 0)) AS closing_usd,
       count(*) FILTER (closed_in > report_month) AS open_cycles
FROM months JOIN plans ON sold_in <= report_month
GROUP BY ALL
