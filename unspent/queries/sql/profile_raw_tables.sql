WITH columns_of(table_name, names) AS (VALUES
    ('raw_students', ['student_id', 'join_ts', 'country_code', 'acquisition_channel', 'persona',
                      'first_subject', 'load_date']),
    ('raw_payments', ['payment_id', 'student_id', 'payment_ts', 'hours', 'price_per_hour_usd',
                      'load_date']),
    ('raw_lessons', ['lesson_id', 'student_id', 'booking_ts', 'hours_booked', 'load_date'])
),
records(table_name, texts) AS (
    SELECT 'raw_students', [student_id::VARCHAR, strftime(join_ts, '%Y-%m-%d %H:%M:%S.%f'),
           country_code, acquisition_channel, persona, first_subject, load_date::VARCHAR]
    FROM raw_students
    UNION ALL
    SELECT 'raw_payments', [payment_id::VARCHAR, student_id::VARCHAR,
           strftime(payment_ts, '%Y-%m-%d %H:%M:%S.%f'), hours::VARCHAR,
           price_per_hour_usd::VARCHAR, load_date::VARCHAR]
    FROM raw_payments
    UNION ALL
    SELECT 'raw_lessons', [lesson_id::VARCHAR, student_id::VARCHAR,
           strftime(booking_ts, '%Y-%m-%d %H:%M:%S.%f'), hours_booked::VARCHAR, load_date::VARCHAR]
    FROM raw_lessons
),
counted AS (
    SELECT *, count(*) AS copies,
           if(column_name SIMILAR TO '.*_id|hours.*|price.*', try_cast(value AS DECIMAL(38, 2)), 0)
               AS number
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(texts) AS value
          FROM records JOIN columns_of USING (table_name))
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       any_value(value ORDER BY number, value) AS min_value,
       any_value(value ORDER BY number DESC, value DESC) AS max_value,
       any_value(value ORDER BY copies DESC, number, value) AS top_value,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT table_name, unnest(names) AS column_name FROM columns_of)
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
