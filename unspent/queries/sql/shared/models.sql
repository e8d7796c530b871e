-- The models as each row of "runs" sees them. DuckDB divides in floating point, so quotients are
-- scaled to whole units before they are rounded; a half is then represented exactly.
staged_students AS (
    SELECT student_id, join_ts, join_ts::DATE AS join_date,
           lower(trim(country_code, ' ')) AS country_code,
           lower(trim(acquisition_channel, ' ')) AS acquisition_channel,
           lower(trim(persona, ' ')) AS persona,
           lower(trim(first_subject, ' ')) AS first_subject,
           load_date
    FROM raw_students
    WHERE student_id IS NOT NULL AND join_ts IS NOT NULL
),
staged_updates AS (
    SELECT student_id, update_id, updated_ts,
           lower(trim(country_code, ' ')) AS country_code,
           lower(trim(acquisition_channel, ' ')) AS acquisition_channel,
           lower(trim(persona, ' ')) AS persona,
           lower(trim(first_subject, ' ')) AS first_subject,
           load_date
    FROM raw_student_updates
    WHERE update_id IS NOT NULL AND student_id IS NOT NULL AND updated_ts IS NOT NULL
),
staged_payments AS (
    SELECT payment_id, student_id, payment_ts, payment_ts::DATE AS paid_on, hours,
           price_per_hour_usd AS price, (hours * price_per_hour_usd)::DECIMAL(18, 2) AS plan_value,
           load_date
    FROM raw_payments
    WHERE payment_id IS NOT NULL AND student_id IS NOT NULL AND payment_ts IS NOT NULL
      AND price_per_hour_usd > 0
),
lessons AS (
    SELECT lesson_id, student_id, booking_ts, booking_ts::DATE AS booking_date, hours_booked,
           load_date
    FROM raw_lessons
    WHERE lesson_id IS NOT NULL AND student_id IS NOT NULL AND booking_ts IS NOT NULL
      AND hours_booked > 0
),
students AS (
    SELECT as_of, s.* EXCLUDE (load_date)
    FROM staged_students s JOIN runs ON load_date <= loaded_by
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, student_id
        ORDER BY load_date DESC, join_ts, country_code, acquisition_channel, persona, first_subject)
),
payments AS (
    SELECT *
    FROM staged_payments JOIN runs ON load_date <= loaded_by
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, payment_id ORDER BY load_date, student_id, payment_ts, hours, price)
),
cycles AS (
    SELECT *,
           paid_on + (cycle_days - 1) AS ends_on,
           (as_of - paid_on)::INT AS age,
           ends_on <= as_of AS closed,
           if(closed, 'closed', 'open') AS cycle_status,
           if(paid_on = min(paid_on) OVER own, 'new', 'returning') AS student_type,
           (row_number() OVER (own ORDER BY payment_ts, payment_id))::INT AS cycle_number
    FROM payments
    WINDOW own AS (PARTITION BY as_of, student_id)
),
profiles AS (
    SELECT s.*, min(paid_on) AS first_payment_date, nullif(count(payment_id), 0) AS total_payments,
           ['never_paid', 'single_cycle', 'early_lifecycle', 'early_lifecycle', 'established']
               [least(count(payment_id), 4) + 1] AS lifecycle_stage
    FROM students s LEFT JOIN payments USING (as_of, student_id)
    GROUP BY ALL
),
cycle_lessons AS (
    SELECT as_of, payment_id, l.*, (booking_date - paid_on)::INT AS lesson_day
    FROM cycles c
    JOIN lessons l
      ON l.student_id = c.student_id AND booking_date BETWEEN paid_on AND ends_on
     AND l.load_date <= loaded_by
),
used AS (
    SELECT *,
           greatest(hours - booked, 0)::DECIMAL(18, 2) AS unused,
           round(unused * price, 2) AS unused_usd,
           0.2 * least(booked, hours) * price AS commission
    FROM (
        SELECT c.*, coalesce(sum(hours_booked), 0)::DECIMAL(18, 2) AS booked,
               count(lesson_id) AS lessons_count, max(booking_date) AS last_booking_date
        FROM cycles c LEFT JOIN cycle_lessons USING (as_of, payment_id)
        GROUP BY ALL
    )
),
rated AS (
    SELECT *,
           if(closed, 10000 * unused / nullif(hours, 0), NULL) AS basis_points,
           round(round(avg(basis_points) OVER (PARTITION BY as_of, hours), 7))::INT * 0.0001
               AS plan_rate,
           round(round(avg(basis_points) OVER (PARTITION BY as_of), 7))::INT * 0.0001
               AS overall_rate,
           round(hours * coalesce(plan_rate, overall_rate), 2) AS first_guess
    FROM used
),
valued AS (
    SELECT *,
           if(closed, 'actual', if(booked >= hours, 'fully_booked_zero',
              if(age = 0, 'historical_rate_fallback', 'burn_rate_projection'))) AS method,
           CASE method
               WHEN 'historical_rate_fallback' THEN first_guess
               WHEN 'burn_rate_projection' THEN 0.0001 * greatest(
                   round(10000 * (hours * age - cycle_days * booked) / age)::BIGINT, 0)
               ELSE unused
           END::DECIMAL(18, 4) AS breakage_hours,
           round(breakage_hours * price, 2)::DECIMAL(18, 2) AS breakage_usd,
           round(commission, 2)::DECIMAL(18, 2) AS commission_usd,
           round(commission + breakage_hours * price, 2)::DECIMAL(18, 2) AS total_revenue_usd
    FROM rated
),
days AS (
    SELECT d.*, coalesce(sum(hours_booked), 0)::DECIMAL(18, 2) AS so_far,
           paid_on + day AS snapshot_date
    FROM (SELECT *, unnest(range(least(age + 1, cycle_days)))::INT AS day FROM rated) d
    LEFT JOIN cycle_lessons l
      ON l.as_of = d.as_of AND l.payment_id = d.payment_id AND lesson_day <= day
    GROUP BY ALL
),
snapshots AS (
    SELECT *,
           if(snapshot_date = ends_on, 'closed', 'open') AS status,
           (round(10000 * so_far / nullif(day, 0))::BIGINT * 0.0001)::DECIMAL(18, 4) AS pace,
           if(status = 'closed', 'actual', if(so_far >= hours, 'fully_booked_zero',
              if(day = 0, 'historical_rate_fallback', 'burn_rate_projection'))) AS method,
           CASE method
               WHEN 'historical_rate_fallback' THEN first_guess
               WHEN 'burn_rate_projection' THEN greatest(hours - cycle_days * pace, 0)
               ELSE greatest(hours - so_far, 0)
           END::DECIMAL(18, 4) AS breakage_hours,
           round(breakage_hours * price, 2)::DECIMAL(18, 2) AS breakage_usd
    FROM days
),
report_dates AS (SELECT as_of - unnest(range(91))::INT AS report_date FROM runs)
