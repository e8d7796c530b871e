SELECT 'dim_students', MAP {
    'student_id unique': 0,
    'student_id not_null': 0,
    'join_date not_null': 0,
    'lifecycle_stage not_null': 0,
    'lifecycle_stage accepted_values': 0}
UNION ALL
SELECT 'fct_payments', MAP {
    'payment_id unique': 0,
    'payment_id not_null': 0,
    'breakage_usd not_null': count(*) - count(breakage_usd),
    'is_estimate not_null': 0,
    'cycle_status accepted_values': 0,
    'hours_purchased accepted_values': count(*) FILTER (hours NOT IN (4, 6, 8, 10, 12, 16, 20)),
    'student_type accepted_values': 0,
    'estimation_method accepted_values': 0}
FROM valued
UNION ALL
SELECT 'fct_breakage_daily', MAP {
    'payment_id,snapshot_date unique': 0,
    'payment_id not_null': 0,
    'snapshot_date not_null': 0,
    'breakage_usd not_null': count(*) - count(breakage_usd),
    'is_estimate not_null': 0,
    'cycle_status accepted_values': 0,
    'estimation_method accepted_values': 0}
FROM snapshots
