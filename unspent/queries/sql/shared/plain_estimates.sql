-- Both kinds of estimate on every day of the plans with hours, unrounded.
estimates AS (
    SELECT d.*,
           if(so_far >= hours, 0, usual) AS by_rate,
           greatest(hours * day - 28 * so_far, 0) / nullif(day, 0) AS by_burn
    FROM days d
    LEFT JOIN (SELECT hours, avg(unused) AS usual FROM used WHERE closed GROUP BY ALL) USING (hours)
    WHERE hours > 0
)
