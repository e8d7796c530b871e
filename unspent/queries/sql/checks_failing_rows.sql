WITH $today, $models,
failing(model, column_name, check_name, row_id, snapshot_date, found, allowed) AS (
    SELECT 'stg_students', 'student_id', 'unique', student_id, NULL::DATE,
           count(*)::DECIMAL(24, 4), NULL::DECIMAL(24, 4)
    FROM staged_students GROUP BY student_id HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_payments', 'payment_id', 'unique', payment_id, NULL, count(*), NULL
    FROM staged_payments GROUP BY payment_id HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_lessons', 'lesson_id', 'unique', lesson_id, NULL, count(*), NULL
    FROM lessons GROUP BY lesson_id HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_payments', 'hours_purchased', if(hours IS NULL, 'not_null', 'in_range'), payment_id,
           NULL, hours, NULL
    FROM staged_payments WHERE hours IS NULL OR hours NOT BETWEEN 4 AND 20
    UNION ALL
    SELECT unnest(['payment_cycles', 'fct_payments']), 'hours_purchased', 'accepted_values',
           payment_id, NULL, hours, NULL
    FROM cycles WHERE hours NOT IN (4, 6, 8, 10, 12, 16, 20)
    UNION ALL
    SELECT 'payment_cycles', 'days_elapsed', 'non_negative', payment_id, NULL, age, NULL
    FROM cycles WHERE age < 0
    UNION ALL
    SELECT 'fct_payments', 'breakage_usd', 'not_null', payment_id, NULL, NULL, NULL
    FROM valued WHERE breakage_usd IS NULL
    UNION ALL
    SELECT 'fct_breakage_daily', 'breakage_usd', 'not_null', payment_id, snapshot_date, NULL, NULL
    FROM snapshots WHERE breakage_usd IS NULL
    UNION ALL
    SELECT 'fct_payments', NULL, 'no_overbooking', payment_id, NULL, booked, hours
    FROM valued WHERE booked > hours
    UNION ALL
    SELECT 'fct_payments', NULL, 'breakage_not_exceed_plan', payment_id, NULL, breakage_hours, hours
    FROM valued WHERE breakage_hours > hours
    UNION ALL
    SELECT 'fct_payments', NULL, 'total_revenue_not_exceed_plan', payment_id, NULL,
           breakage_usd + commission_usd, plan_value
    FROM valued WHERE breakage_usd + commission_usd - plan_value > 0.01
    UNION ALL
    SELECT 'fct_payments', NULL, name, NULL, NULL, in_fact::DECIMAL(24, 4), staged::DECIMAL(24, 4)
    FROM (VALUES
        ('payment_count', (SELECT count(*) FROM valued), (SELECT count(*) FROM staged_payments)),
        ('plan_value', (SELECT coalesce(sum(plan_value), 0) FROM valued),
                       (SELECT coalesce(sum(plan_value), 0) FROM staged_payments))
    ) AS totals(name, in_fact, staged)
    WHERE in_fact != staged
)
SELECT model, column_name, check_name,
       if(check_name = 'no_overbooking', 'warn', 'error') AS severity, row_id, snapshot_date,
       found::DECIMAL(24, 4) AS found_value, allowed::DECIMAL(24, 4) AS limit_value
FROM failing
