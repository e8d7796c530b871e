runs AS (SELECT DATE '2026-04-17' AS as_of, DATE '9999-12-31' AS loaded_by, 28 AS cycle_days)
