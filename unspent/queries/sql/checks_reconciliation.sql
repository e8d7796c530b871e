WITH $three_days, $models,
staged AS (FROM staged_payments WHERE load_date <= (SELECT max(as_of) FROM runs)),
merged AS (
    SELECT DISTINCT payment_id, plan_value
    FROM cycles WHERE age <= 28 OR as_of = (SELECT min(as_of) FROM runs)
),
totals(check_name, staged_total, fact_total) AS (
    SELECT 'payment_count', (SELECT count(*) FROM staged), (SELECT count(*) FROM merged)
    UNION ALL
    SELECT 'plan_value', (SELECT coalesce(sum(plan_value), 0) FROM staged),
           (SELECT coalesce(sum(plan_value), 0) FROM merged)
)
SELECT *, staged_total - fact_total AS difference, if(difference = 0, 'pass', 'fail') AS status
FROM totals
