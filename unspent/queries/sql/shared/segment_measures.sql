count(*) AS closed_cycles,
sum(unused_usd) AS breakage_usd,
coalesce(sum(plan_value), 0) AS plan_value_usd,
round(10000 * sum(unused_usd) / nullif(sum(plan_value), 0))::BIGINT * 0.01 AS breakage_rate_pct
