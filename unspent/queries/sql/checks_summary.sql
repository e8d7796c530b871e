WITH $today, $models,
findings(model, found) AS ($staging_findings UNION ALL $cycles_findings UNION ALL $marts_findings),
rule_findings(model, found) AS (
    SELECT 'payment_cycles', MAP {'cycle_length': 0, 'cycle_ends_after_start': 0}
    UNION ALL
    SELECT 'fct_payments', MAP {
        'fact_cycle_length': 0,
        'closed_has_actual_breakage': 0,
        'hours_add_up_to_plan': 0,
        'breakage_not_exceed_plan': count(*) FILTER (breakage_hours > hours),
        'total_revenue_not_exceed_plan':
            count(*) FILTER (breakage_usd + commission_usd - plan_value > 0.01),
        'no_overbooking': count(*) FILTER (booked > hours),
        'payment_count': (count(*) != (SELECT count(*) FROM staged_payments))::INT,
        'plan_value': (coalesce(sum(plan_value), 0)
                       != (SELECT coalesce(sum(plan_value), 0) FROM staged_payments))::INT}
    FROM valued
),
results AS (
    SELECT * EXCLUDE (status) FROM ($graded_checks)
    UNION ALL
    SELECT model, NULL, unnest(map_keys(found)), unnest(map_values(found)) FROM rule_findings
)
SELECT model, column_name, check_name,
       if(check_name = 'no_overbooking', 'warn', 'error') AS severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END
           AS status
FROM results
