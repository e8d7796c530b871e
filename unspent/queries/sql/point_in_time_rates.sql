WITH $today, $models
SELECT DISTINCT ends_on AS rate_date, hours AS plan_size, count(*) OVER plan AS cycles_to_date,
       round(round(avg(basis_points) OVER plan, 7))::INT * 0.0001 AS avg_breakage_rate,
       round(round(avg(basis_points) OVER (ORDER BY ends_on), 7))::INT * 0.0001
           AS overall_avg_breakage_rate
FROM rated
WHERE basis_points IS NOT NULL
WINDOW plan AS (PARTITION BY hours ORDER BY ends_on)
