WITH $today, $models
SELECT student_id, join_ts, join_date, country_code, acquisition_channel, persona, first_subject,
       date_trunc('month', join_date)::DATE AS join_cohort,
       date_trunc('month', first_payment_date)::DATE AS first_payment_cohort,
       first_payment_date, total_payments,
       (first_payment_date - join_date)::INT AS days_to_first_payment, lifecycle_stage
FROM profiles
