runs AS (
    SELECT as_of, as_of AS loaded_by, 28 AS cycle_days
    FROM unnest([DATE '2026-04-14', DATE '2026-04-15', DATE '2026-04-17']) AS dates(as_of)
)
