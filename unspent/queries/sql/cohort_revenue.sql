WITH $today, $models,
members AS (
    SELECT *, count(*) OVER (PARTITION BY first_payment_cohort) AS cohort_students
    FROM (SELECT student_id, date_trunc('month', min(paid_on))::DATE AS first_payment_cohort
          FROM cycles GROUP BY ALL)
),
monthly AS (
    SELECT first_payment_cohort,
           date_diff('month', first_payment_cohort, ends_on)::INT AS months_since, cohort_students,
           sum(breakage_usd) AS breakage_usd, sum(total_revenue_usd) AS revenue_usd
    FROM valued JOIN members USING (student_id)
    WHERE closed
    GROUP BY ALL
)
SELECT *, sum(revenue_usd) OVER so_far / cohort_students AS cumulative_per_student_usd
FROM monthly
WINDOW so_far AS (PARTITION BY first_payment_cohort ORDER BY months_since)
