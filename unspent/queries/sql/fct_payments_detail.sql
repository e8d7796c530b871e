WITH $today, $models
SELECT payment_id, student_id, paid_on AS cycle_start, ends_on AS cycle_end, cycle_status,
       least(age, 27) AS days_elapsed, greatest(27 - age, 0) AS days_remaining,
       hours AS hours_purchased, price AS price_per_hour_usd, plan_value AS total_plan_value_usd,
       student_type, cycle_number, country_code, persona, acquisition_channel, first_subject,
       date_trunc('month', join_date)::DATE AS join_cohort,
       date_trunc('month', paid_on)::DATE AS payment_cohort, join_date, lifecycle_stage,
       (first_payment_date - join_date)::INT AS days_to_first_payment,
       date_trunc('month', first_payment_date)::DATE AS first_payment_cohort, total_payments,
       booked AS hours_booked_so_far, unused AS hours_remaining, lessons_count, last_booking_date,
       (round(10000 * booked / nullif(least(age, 27), 0))::BIGINT * 0.0001)::DECIMAL(18, 4)
           AS daily_burn_rate,
       (booked >= hours) IS TRUE AS is_fully_booked,
       plan_rate AS historical_avg_breakage_rate, overall_rate AS overall_avg_breakage_rate,
       method AS estimation_method,
       if(closed, breakage_hours, NULL) AS actual_breakage_hours,
       if(closed, NULL, breakage_hours) AS estimated_breakage_hours, breakage_hours,
       if(closed, breakage_usd, NULL) AS actual_breakage_usd,
       if(closed, NULL, breakage_usd) AS estimated_breakage_usd, breakage_usd,
       NOT closed AS is_estimate, commission_usd, total_revenue_usd,
       (booked > hours) IS TRUE AS is_overbooked
FROM valued LEFT JOIN profiles USING (as_of, student_id)
