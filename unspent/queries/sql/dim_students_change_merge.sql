WITH $fortnightly, $models,
states AS (
    SELECT as_of, s.student_id,
           if(update_id IS NULL,
              [s.country_code, s.acquisition_channel, s.persona, s.first_subject],
              [u.country_code, u.acquisition_channel, u.persona, u.first_subject]) AS attributes
    FROM students s
    LEFT JOIN staged_updates u ON u.student_id = s.student_id AND u.load_date <= as_of
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, s.student_id ORDER BY updated_ts DESC, update_id DESC)
),
writes AS (
    FROM states
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY student_id ORDER BY as_of)
)
SELECT student_id,
       last(attributes[1] ORDER BY as_of) AS country_code,
       last(attributes[2] ORDER BY as_of) AS acquisition_channel,
       last(attributes[3] ORDER BY as_of) AS persona,
       last(attributes[4] ORDER BY as_of) AS first_subject,
       min(as_of) AS first_run, max(as_of) AS changed_run, (count(*) - 1)::INT AS rewrites
FROM writes
GROUP BY student_id
