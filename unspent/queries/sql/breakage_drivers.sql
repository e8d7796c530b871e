WITH $today, $models,
rates AS (
    SELECT unused::DOUBLE / hours AS rate,
           unnest(['hours_purchased', 'student_type', 'cycle_bucket', 'country_code',
                   'acquisition_channel', 'persona', 'first_subject']) AS dimension,
           unnest([hours::VARCHAR, student_type, least(cycle_number, 4)::VARCHAR, country_code,
                   acquisition_channel, persona, first_subject]) AS segment
    FROM used LEFT JOIN students USING (as_of, student_id)
    WHERE closed AND hours > 0
),
compared AS (
    SELECT *, avg(rate) OVER (PARTITION BY dimension, segment) AS segment_mean,
           avg(rate) OVER (PARTITION BY dimension) AS overall_mean
    FROM rates
)
SELECT dimension, count(*) AS cycles, count(DISTINCT [segment]) AS segments,
       if(min(rate) = max(rate), NULL,
          sum((segment_mean - overall_mean) ** 2) / sum((rate - overall_mean) ** 2))
           AS explained_share
FROM compared
GROUP BY dimension
