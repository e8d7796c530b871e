runs AS (
    SELECT as_of, as_of AS loaded_by, 28 AS cycle_days
    FROM unnest([DATE '2026-03-20', DATE '2026-04-03', DATE '2026-04-17']) AS dates(as_of)
)
