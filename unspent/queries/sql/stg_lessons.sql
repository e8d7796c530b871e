WITH $today, $models
SELECT * EXCLUDE (load_date) FROM lessons
