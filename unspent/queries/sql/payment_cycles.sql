WITH $today, $models
SELECT payment_id, student_id, payment_ts, paid_on AS cycle_start, ends_on AS cycle_end,
       hours AS hours_purchased, price AS price_per_hour_usd, plan_value AS total_plan_value_usd,
       cycle_status, least(age, 27) AS days_elapsed, greatest(27 - age, 0) AS days_remaining,
       student_type, cycle_number, country_code, persona, acquisition_channel, first_subject,
       join_date, date_trunc('month', join_date)::DATE AS join_cohort,
       date_trunc('month', paid_on)::DATE AS payment_cohort
FROM cycles LEFT JOIN students USING (student_id)
