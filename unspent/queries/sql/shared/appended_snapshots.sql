-- The snapshots that each run stores: those dated after all that the earlier runs computed.
marks AS (
    SELECT as_of, max(max(snapshot_date)) OVER earlier AS stored_through
    FROM snapshots
    GROUP BY as_of
    WINDOW earlier AS (ORDER BY as_of ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
appended AS (
    FROM snapshots JOIN marks USING (as_of)
    WHERE stored_through IS NULL OR snapshot_date > stored_through
)
