WITH $today, $models
SELECT grouping(country_code, acquisition_channel, persona, first_subject)::INT AS rollup_mask,
       country_code, acquisition_channel, persona, first_subject,
       count(*) AS closed_cycles, count(DISTINCT student_id) AS students,
       sum(unused_usd) AS breakage_usd, coalesce(sum(plan_value), 0) AS plan_value_usd
FROM used LEFT JOIN students USING (student_id)
WHERE closed
GROUP BY CUBE (country_code, acquisition_channel, persona, first_subject)
HAVING count(*) > 0
