WITH $today, $models, $plain_estimates
SELECT day AS days_elapsed, count(*) AS cycles,
       avg(abs(by_burn - unused) * price) AS burn_error_usd,
       avg(abs(by_rate - unused) * price) AS rate_error_usd,
       if(rate_error_usd < burn_error_usd, 'rate', 'burn') AS better
FROM estimates
WHERE closed AND day BETWEEN 1 AND 26
GROUP BY day
