WITH $csv_records
SELECT * EXCLUDE (line_id) FROM csv_payments
