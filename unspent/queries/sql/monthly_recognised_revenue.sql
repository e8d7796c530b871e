WITH $today, $models,
monthly AS (
    SELECT date_trunc('month', ends_on)::DATE AS close_month, count(*) AS closed_cycles,
           sum(commission_usd) AS commission_usd, sum(breakage_usd) AS breakage_usd,
           sum(total_revenue_usd) AS total_revenue_usd
    FROM valued
    WHERE closed
    GROUP BY ALL
)
SELECT *, sum(total_revenue_usd) OVER (ORDER BY close_month) AS cumulative_revenue_usd FROM monthly
