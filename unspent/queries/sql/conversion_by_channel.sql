WITH $today, $models
SELECT date_trunc('month', join_date)::DATE AS join_cohort, acquisition_channel,
       count(*) AS students, count(total_payments) AS payers,
       count(*) FILTER (total_payments >= 4) AS established,
       count(total_payments) / count(*) AS conversion_rate,
       median(first_payment_date - join_date) AS median_days_to_first_payment
FROM profiles
GROUP BY ALL
