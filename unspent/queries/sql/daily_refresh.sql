WITH $three_days, $models, $appended_snapshots,
stored AS (
    SELECT as_of AS run_date, 'dim_students' AS table_name, 0 AS hours FROM students
    UNION ALL
    SELECT r.as_of, 'fct_payments', last(booked ORDER BY u.as_of)
    FROM runs r JOIN used u ON u.as_of <= r.as_of
    WHERE age <= 28 OR u.as_of = (SELECT min(as_of) FROM runs)
    GROUP BY r.as_of, payment_id
    UNION ALL
    SELECT r.as_of, 'fct_breakage_daily', so_far FROM runs r JOIN appended a ON a.as_of <= r.as_of
),
marts AS (
    SELECT as_of AS run_date,
           unnest(['dim_students', 'fct_payments', 'fct_breakage_daily']) AS table_name
    FROM runs
)
SELECT run_date, table_name, count(hours) AS row_count,
       if(table_name = 'dim_students', NULL, coalesce(sum(hours), 0)) AS booked_hours
FROM marts LEFT JOIN stored USING (run_date, table_name)
GROUP BY run_date, table_name
