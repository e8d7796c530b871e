WITH RECURSIVE $today, $models,
-- A plan may take from the student's running hours between "opens" and "closes".
plans AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY cycle_number) AS turn
    FROM (
        SELECT payment_id, student_id, cycle_number, hours, price,
               coalesce(sum(hours_booked) FILTER (booking_date < paid_on), 0) AS opens,
               coalesce(sum(hours_booked) FILTER (booking_date <= ends_on), 0) AS closes
        FROM cycles LEFT JOIN lessons USING (student_id)
        WHERE hours > 0
        GROUP BY ALL
    )
),
turns(student_id, turn, began, ended) AS (
    SELECT student_id, turn, opens, least(opens + hours, closes) FROM plans WHERE turn = 1
    UNION ALL
    SELECT p.student_id, p.turn, greatest(ended, opens),
           least(greatest(ended, opens) + hours, closes)
    FROM turns t JOIN plans p ON p.student_id = t.student_id AND p.turn = t.turn + 1
)
SELECT payment_id, student_id, (ended - began)::DECIMAL(18, 2) AS allocated_hours,
       hours - allocated_hours AS unused_hours, round(unused_hours * price, 2) AS unused_usd
FROM plans JOIN turns USING (student_id, turn)
