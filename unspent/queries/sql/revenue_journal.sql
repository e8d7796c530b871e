WITH runs AS (SELECT DATE '2026-04-17' AS as_of, as_of AS loaded_by, 28 AS cycle_days),
$models,
closed_cycles AS (SELECT *, greatest(ends_on, load_date) AS first_known FROM cycles WHERE closed),
dates AS (
    SELECT payment_id, first_known AS posting_date FROM closed_cycles
    UNION
    SELECT payment_id, l.load_date
    FROM closed_cycles JOIN cycle_lessons l USING (payment_id)
    WHERE l.load_date > first_known
),
balances AS (
    SELECT payment_id, posting_date, ends_on, first_known,
           round(0.2 * least(known, hours) * price, 2) AS commission,
           round(greatest(hours - known, 0) * price, 2) AS breakage
    FROM (
        SELECT *, (
            SELECT coalesce(sum(hours_booked), 0)::DECIMAL(18, 2) FROM cycle_lessons l
            WHERE l.payment_id = d.payment_id AND l.load_date <= posting_date) AS known
        FROM dates d
    ) JOIN closed_cycles USING (payment_id)
)
SELECT payment_id, posting_date, ends_on AS close_date,
       if(posting_date = first_known, 'recognition', 'adjustment') AS entry_type,
       (commission - lag(commission, 1, 0) OVER own)::DECIMAL(18, 2) AS commission_usd,
       (breakage - lag(breakage, 1, 0) OVER own)::DECIMAL(18, 2) AS breakage_usd
FROM balances
WINDOW own AS (PARTITION BY payment_id ORDER BY posting_date)
QUALIFY entry_type = 'recognition' OR commission_usd != 0 OR breakage_usd != 0
