WITH $today, $models
SELECT ends_on AS close_date, count(*) AS open_cycles,
       coalesce(sum(breakage_usd), 0) AS expected_usd, sum(unused_usd) AS ceiling_usd
FROM valued
WHERE hours > 0 AND age BETWEEN 0 AND 26
GROUP BY ALL
