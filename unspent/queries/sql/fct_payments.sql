WITH $today, $models
SELECT payment_id, student_id, paid_on AS cycle_start, ends_on AS cycle_end, cycle_status,
       hours AS hours_purchased, booked AS hours_booked_so_far, method AS estimation_method,
       breakage_hours, breakage_usd, NOT closed AS is_estimate, commission_usd, total_revenue_usd
FROM valued
