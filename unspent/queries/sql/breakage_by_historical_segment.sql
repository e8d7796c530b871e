WITH $today, $models,
versions AS (
    SELECT student_id, [country_code, persona] AS segment, TIMESTAMP '-infinity' AS updated_ts,
           0 AS update_id
    FROM students
    UNION ALL
    SELECT student_id, [country_code, persona], updated_ts, update_id
    FROM staged_updates SEMI JOIN students USING (student_id)
),
placed AS (
    SELECT payment_id, unused_usd,
           last(segment ORDER BY updated_ts, update_id) FILTER (updated_ts <= payment_ts)
               AS paid_as,
           last(segment ORDER BY updated_ts, update_id) AS latest
    FROM used LEFT JOIN versions USING (student_id)
    WHERE closed
    GROUP BY ALL
)
SELECT paid_as[1] AS country_code, paid_as[2] AS persona, count(*) AS closed_cycles,
       sum(unused_usd) AS breakage_usd,
       count(*) FILTER (paid_as IS DISTINCT FROM latest) AS moved_cycles
FROM placed
GROUP BY ALL
