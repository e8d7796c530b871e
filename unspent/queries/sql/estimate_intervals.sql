WITH $today, $models, $plain_estimates,
ranges AS (
    SELECT *, coalesce(by_burn, by_rate) AS estimate,
           stddev_samp(unused - estimate) FILTER (closed) OVER (PARTITION BY hours, day) AS sd
    FROM estimates
),
unrounded AS (
    SELECT payment_id, day, estimate AS estimate_hours, sd AS error_sd,
           if(sd IS NULL, NULL, greatest(estimate - 1.96 * sd, 0)) AS low_hours,
           if(sd IS NULL, NULL, least(estimate + 1.96 * sd, hours)) AS high_hours
    FROM ranges
    WHERE NOT closed AND day = age
)
SELECT payment_id, day AS days_elapsed, round(COLUMNS('_hours|_sd')::DECIMAL(28, 11), 4)
FROM unrounded
