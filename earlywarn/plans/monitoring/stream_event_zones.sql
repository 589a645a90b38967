-- uses: applied_events
SELECT
    event_id, customer_id, event_no, salary_drift_total, utility_drift_total, atm_count, failed_emi,
    balance_after AS current_balance, stream_zone
FROM applied_events
WHERE sequence = 'arrival'
