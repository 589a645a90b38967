-- uses: raised_alerts, final_states
SELECT
    customer_id, alert_no, event_id AS line_id, event_time, rule, severity, drift_days,
    severity || ': ' || CASE rule
        WHEN 'salary_drift' THEN 'late salary, received ' || drift_days || ' days later than usual.'
        WHEN 'utility_drift' THEN 'late bill, utilities paid ' || drift_days || ' days later than usual.'
        WHEN 'cash_hoarding' THEN 'cash hoarding, the customer keeps withdrawing cash.'
        WHEN 'failed_debit' THEN 'bounced debit, the account lacked the funds.'
    END AS message,
    latest.salary_drift_total + latest.utility_drift_total AS total_drift_days,
    latest.atm_count, latest.failed_emi, latest.current_balance, latest.stream_zone
FROM raised_alerts
JOIN final_states AS latest USING (sequence, customer_id)
WHERE sequence = 'feed'
