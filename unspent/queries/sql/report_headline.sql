WITH $today, $models
SELECT coalesce(sum(breakage_usd), 0) AS total_breakage_usd,
       coalesce(sum(breakage_usd) FILTER (closed), 0) AS actual_breakage_usd,
       coalesce(sum(breakage_usd) FILTER (NOT closed), 0) AS estimated_breakage_usd,
       count(*) FILTER (closed) AS closed_cycles, count(*) FILTER (NOT closed) AS open_cycles,
       round(10000 * total_breakage_usd / nullif(sum(plan_value), 0))::BIGINT * 0.01
           AS breakage_rate_pct,
       coalesce(sum(commission_usd), 0) AS commission_usd,
       coalesce(sum(total_revenue_usd), 0) AS total_revenue_usd
FROM valued
