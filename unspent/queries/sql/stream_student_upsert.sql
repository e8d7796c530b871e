WITH $today, $models
SELECT * EXCLUDE (load_date)
FROM staged_updates
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_ts DESC, update_id DESC) = 1
