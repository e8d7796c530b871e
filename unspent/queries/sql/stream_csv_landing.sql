WITH $csv_records
SELECT dataset, file_name,
       count(*) FILTER (outcome = 'loaded') AS loaded_lines,
       count(*) FILTER (outcome = 'malformed') AS malformed_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped_lines
FROM records
GROUP BY ALL
