WITH $today, $models
SELECT least(cycle_number, 4) AS cycle_bucket, $segment_measures FROM used WHERE closed GROUP BY ALL
