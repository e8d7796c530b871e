WITH $today, $models
SELECT payment_id, snapshot_date, student_id, paid_on AS cycle_start, ends_on AS cycle_end,
       status AS cycle_status, day AS days_elapsed, 27 - day AS days_remaining,
       hours AS hours_purchased, price AS price_per_hour_usd, so_far AS hours_booked_so_far,
       greatest(hours - so_far, 0)::DECIMAL(18, 2) AS hours_remaining, pace AS daily_burn_rate,
       (so_far >= hours) IS TRUE AS is_fully_booked, method AS estimation_method,
       student_type, cycle_number, country_code, persona, acquisition_channel,
       date_trunc('month', paid_on)::DATE AS payment_cohort,
       plan_rate AS historical_avg_breakage_rate, overall_rate AS overall_avg_breakage_rate,
       if(day = 27, breakage_hours, NULL) AS actual_breakage_hours,
       if(day = 27, breakage_usd, NULL) AS actual_breakage_usd,
       if(day < 27, breakage_hours, NULL) AS estimated_breakage_hours,
       if(day < 27, breakage_usd, NULL) AS estimated_breakage_usd,
       breakage_hours, breakage_usd, day < 27 AS is_estimate,
       round(0.2 * least(so_far, hours) * price, 2) AS commission_usd,
       round((0.2 * least(so_far, hours) + breakage_hours) * price, 2) AS total_revenue_usd,
       (so_far > hours) IS TRUE AS is_overbooked, plan_value AS total_plan_value_usd
FROM snapshots LEFT JOIN students USING (as_of, student_id)
