WITH $today, $models
SELECT payment_id, student_id, persona,
       (row_number() OVER (PARTITION BY persona ORDER BY breakage_usd DESC, payment_id))::INT
           AS risk_rank,
       27 - age AS days_remaining, breakage_hours AS at_risk_hours, breakage_usd AS at_risk_usd
FROM valued LEFT JOIN students USING (student_id)
WHERE hours > 0 AND age BETWEEN 1 AND 20 AND breakage_usd > 0
QUALIFY risk_rank <= 100
