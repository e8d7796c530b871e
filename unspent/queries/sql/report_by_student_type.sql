WITH $today, $models
SELECT student_type, $segment_measures FROM used WHERE closed GROUP BY ALL
