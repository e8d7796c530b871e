WITH RECURSIVE $today, $models,
plans AS MATERIALIZED (
    SELECT *, row_number() OVER own AS turn,
           if(lead(paid_on) OVER own = paid_on + 28, hours * 0.5, 0) AS allowance
    FROM used
    WHERE hours > 0
    WINDOW own AS (PARTITION BY student_id ORDER BY cycle_number)
),
turns(student_id, turn, carried_in, carried_out) AS (
    SELECT DISTINCT student_id, 0::BIGINT, 0::DECIMAL(18, 2), 0::DECIMAL(18, 2) FROM plans
    UNION ALL
    SELECT p.student_id, p.turn, carried_out,
           least(greatest(hours + carried_out - booked, 0), allowance)
    FROM turns t JOIN plans p ON p.student_id = t.student_id AND p.turn = t.turn + 1
)
SELECT payment_id, carried_in, carried_out,
       greatest(hours + carried_in - booked, 0) - carried_out AS breakage_hours,
       round(breakage_hours * price, 2) AS breakage_usd
FROM plans JOIN turns USING (student_id, turn)
WHERE closed
