-- uses: applied_events
SELECT event_id, customer_id, event_time, previous_time, gap_days, drift_days
FROM applied_events
WHERE sequence = 'arrival' AND merchant_category = 'SALARY' AND gap_days > 31
