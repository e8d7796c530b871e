-- Each archived line with its fields and what becomes of it.
layouts(dataset, header, kinds) AS (
    VALUES
        ('students', 'student_id,join_ts,country_code,acquisition_channel,persona,first_subject',
         ['whole', 'time', 'text', 'text', 'text', 'text']),
        ('payments', 'payment_id,student_id,payment_ts,hours,price_per_hour_usd',
         ['whole', 'whole', 'time', 'whole', 'amount']),
        ('lessons', 'lesson_id,student_id,booking_ts,hours_booked',
         ['whole', 'whole', 'time', 'amount'])
),
tokenised AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS tokens
    FROM csv_lines JOIN layouts USING (dataset)
),
unquoted AS (
    SELECT *,
           [nullif(if(token[1] = '"', replace(token[2:-2], '""', '"'), token), '')
            FOR token IN tokens] AS fields
    FROM tokenised
),
bad_values AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(fields) AS field, unnest(kinds) AS kind FROM unquoted)
    WHERE field IS NOT NULL AND NOT CASE kind
        WHEN 'whole' THEN regexp_full_match(field, '-?[0-9]+')
            AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'amount' THEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')
            AND try_cast(field AS DECIMAL(10, 2)) IS NOT NULL
            AND abs(try_cast(field AS DECIMAL(20, 2))) < 100000000
        WHEN 'time' THEN try_cast(field AS TIMESTAMP) IS NOT NULL AND field >= '0001'
            AND regexp_full_match(
                field, '[0-9]{4}(-[0-9]{2}){2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')
        ELSE true
    END
),
records AS (
    SELECT line_id, dataset, file_name, fields,
           CASE WHEN line IN ('', header) THEN 'skipped'
                WHEN array_to_string(tokens, ',') != line OR len(tokens) != len(kinds)
                  OR line_id IN (FROM bad_values) THEN 'malformed'
                ELSE 'loaded' END AS outcome
    FROM unquoted
),
csv_students AS (
    SELECT try_cast(fields[1] AS BIGINT) AS student_id, try_cast(fields[2] AS TIMESTAMP) AS join_ts,
           fields[3] AS country_code, fields[4] AS acquisition_channel, fields[5] AS persona,
           fields[6] AS first_subject
    FROM records WHERE dataset = 'students' AND outcome = 'loaded'
),
csv_payments AS (
    SELECT try_cast(fields[1] AS BIGINT) AS payment_id, try_cast(fields[2] AS BIGINT) AS student_id,
           try_cast(fields[3] AS TIMESTAMP) AS payment_ts, try_cast(fields[4] AS BIGINT) AS hours,
           try_cast(fields[5] AS DECIMAL(10, 2)) AS price_per_hour_usd, line_id
    FROM records WHERE dataset = 'payments' AND outcome = 'loaded'
),
csv_lessons AS (
    SELECT try_cast(fields[1] AS BIGINT) AS lesson_id, try_cast(fields[2] AS BIGINT) AS student_id,
           try_cast(fields[3] AS TIMESTAMP) AS booking_ts,
           try_cast(fields[4] AS DECIMAL(10, 2)) AS hours_booked
    FROM records WHERE dataset = 'lessons' AND outcome = 'loaded'
)
