WITH $three_days, $models
SELECT payment_id, paid_on AS cycle_start, as_of AS last_run, cycle_status,
       least(age, 27) AS days_elapsed, cycle_number, student_type
FROM cycles
WHERE age <= 28 OR as_of = (SELECT min(as_of) FROM runs)
QUALIFY as_of = max(as_of) OVER (PARTITION BY payment_id)
