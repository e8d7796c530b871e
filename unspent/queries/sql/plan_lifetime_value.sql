WITH RECURSIVE $today, $models,
observed AS MATERIALIZED (
    SELECT u.payment_id, u.hours, commission + unused * u.price AS revenue,
           first(later.hours ORDER BY later.cycle_number) AS next_hours
    FROM used u
    LEFT JOIN cycles later
      ON later.student_id = u.student_id AND later.hours > 0
     AND later.paid_on BETWEEN u.paid_on + 28 AND u.paid_on + 34
    WHERE u.hours > 0 AND u.age >= 34
    GROUP BY ALL
),
plans AS MATERIALIZED (
    SELECT hours, count(*) AS cycles, avg(revenue) AS avg_revenue_usd,
           count(next_hours) / count(*) AS renewal_rate
    FROM observed
    GROUP BY ALL
),
moves AS MATERIALIZED (
    SELECT hours, next_hours, count(*) / any_value(cycles) AS chance
    FROM observed JOIN plans USING (hours)
    GROUP BY ALL
),
-- The discounted revenue expected in this cycle, the next, the one after that, and so on.
expected(hours, usd) AS (
    SELECT hours, avg_revenue_usd FROM plans
    UNION ALL
    SELECT moves.hours, 0.99 * sum(chance * usd) AS further
    FROM moves JOIN expected ON expected.hours = next_hours
    GROUP BY moves.hours
    HAVING further > 1e-11
)
SELECT hours AS hours_purchased, cycles, avg_revenue_usd, renewal_rate,
       sum(usd) AS lifetime_value_usd
FROM plans JOIN expected USING (hours)
GROUP BY ALL
