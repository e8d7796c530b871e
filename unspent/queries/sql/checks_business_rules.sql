WITH $today, $models
SELECT 'no_overbooking' AS rule_name, payment_id, 'warn' AS severity
FROM valued WHERE booked > hours
UNION ALL
SELECT 'breakage_not_exceed_plan', payment_id, 'error' FROM valued WHERE breakage_hours > hours
UNION ALL
SELECT 'total_revenue_not_exceed_plan', payment_id, 'error'
FROM valued WHERE breakage_usd + commission_usd - plan_value > 0.01
