WITH $today, $models
SELECT payment_id, student_id, payment_ts, paid_on AS payment_date, hours AS hours_purchased,
       price AS price_per_hour_usd, plan_value AS total_plan_value_usd
FROM staged_payments
