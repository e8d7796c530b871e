WITH $today, $models,
states AS (
    SELECT student_id, country_code, acquisition_channel, persona, first_subject,
           NULL::TIMESTAMP AS valid_from
    FROM students
    UNION ALL
    SELECT student_id, country_code, acquisition_channel, persona, first_subject, updated_ts
    FROM staged_updates SEMI JOIN students USING (student_id)
    QUALIFY row_number() OVER (PARTITION BY student_id, updated_ts ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT *, [country_code, acquisition_channel, persona, first_subject] AS attributes
    FROM states
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY student_id ORDER BY valid_from NULLS FIRST)
)
SELECT student_id, (row_number() OVER own)::INT AS version,
       country_code, acquisition_channel, persona, first_subject,
       valid_from, lead(valid_from) OVER own AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW own AS (PARTITION BY student_id ORDER BY valid_from NULLS FIRST)
