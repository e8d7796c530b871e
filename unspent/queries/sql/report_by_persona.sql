WITH $today, $models
SELECT persona, $segment_measures
FROM used LEFT JOIN students USING (student_id)
WHERE closed
GROUP BY ALL
