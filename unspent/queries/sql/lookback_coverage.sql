WITH $today, $models,
needs AS (
    SELECT payment_id, plan_value,
           (greatest(ends_on, c.load_date, max(l.load_date)) - paid_on)::INT AS lookback_days
    FROM cycles c LEFT JOIN cycle_lessons l USING (as_of, payment_id)
    WHERE closed
    GROUP BY payment_id, plan_value, paid_on, ends_on, c.load_date
)
SELECT lookback_days, count(*) AS cycles,
       coalesce(sum(plan_value), 0)::DECIMAL(18, 2) AS plan_value_usd,
       sum(count(*)) OVER (ORDER BY lookback_days) / sum(count(*)) OVER () AS covered_share
FROM needs
GROUP BY lookback_days
