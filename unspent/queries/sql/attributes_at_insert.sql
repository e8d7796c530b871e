WITH $fortnightly, $models
SELECT payment_id, as_of AS first_run, cycle_number, persona, country_code, total_payments,
       lifecycle_stage
FROM cycles LEFT JOIN profiles USING (as_of, student_id)
WHERE age <= 28 OR as_of = (SELECT min(as_of) FROM runs)
QUALIFY as_of = min(as_of) OVER (PARTITION BY payment_id)
