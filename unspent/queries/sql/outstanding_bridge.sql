WITH $today, $models,
levels AS (
    SELECT snapshot_date, sum(breakage_usd) FILTER (day < 27) AS outstanding,
           sum(breakage_usd) FILTER (day = 0) AS added,
           sum(breakage_usd) FILTER (day = 26) AS ending
    FROM snapshots
    GROUP BY ALL
),
bridge AS (
    SELECT report_date, coalesce(eve.outstanding, 0) AS opening_usd,
           coalesce(own.added, 0) AS added_usd, coalesce(eve.ending, 0) AS released_usd,
           coalesce(own.outstanding, 0) AS closing_usd
    FROM report_dates
    LEFT JOIN levels own ON own.snapshot_date = report_date
    LEFT JOIN levels eve ON eve.snapshot_date = report_date - 1
)
SELECT report_date AS snapshot_date, opening_usd, added_usd,
       closing_usd - opening_usd - added_usd + released_usd AS revised_usd,
       released_usd, closing_usd
FROM bridge
