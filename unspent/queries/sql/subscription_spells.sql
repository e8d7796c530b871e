WITH $today, $models,
gaps AS (
    SELECT *, paid_on - lag(paid_on) OVER (PARTITION BY student_id ORDER BY cycle_number) AS gap
    FROM cycles
),
numbered AS (
    SELECT *, sum(if(gap <= 28, 0, 1)) OVER (PARTITION BY student_id ORDER BY cycle_number) AS spell
    FROM gaps
)
SELECT student_id, spell::INT AS spell_number, min(paid_on) AS spell_start,
       max(ends_on) AS spell_end, count(*) AS payments,
       coalesce(sum(plan_value), 0) AS plan_value_usd,
       (max(gap - 28) FILTER (gap > 28))::INT AS gap_days_before,
       bool_or(age BETWEEN 0 AND 27) AS is_active
FROM numbered
GROUP BY ALL
