SELECT 'payment_cycles', MAP {
    'payment_id unique': 0,
    'payment_id not_null': 0,
    'hours_purchased accepted_values': count(*) FILTER (hours NOT IN (4, 6, 8, 10, 12, 16, 20)),
    'cycle_status accepted_values': 0,
    'days_elapsed not_null': 0,
    'days_elapsed non_negative': count(*) FILTER (age < 0),
    'days_remaining not_null': 0,
    'days_remaining non_negative': 0}
FROM cycles
