WITH $today, $models,
paid AS (
    SELECT student_id, paid_on,
           date_trunc('month', min(paid_on) OVER (PARTITION BY student_id))::DATE AS cohort
    FROM cycles
    WHERE age >= 0
),
cells AS (
    SELECT cohort, count(DISTINCT student_id) AS cohort_students,
           unnest(range(date_diff('month', cohort, DATE '2026-05-01')))::INT AS months_since
    FROM paid
    GROUP BY cohort
)
SELECT c.cohort AS first_payment_cohort, months_since, cohort_students,
       count(DISTINCT student_id) AS paying_students, paying_students / cohort_students AS retention
FROM cells c
LEFT JOIN paid p ON p.cohort = c.cohort AND date_diff('month', p.cohort, paid_on) = months_since
GROUP BY c.cohort, months_since, cohort_students
