-- uses: raised_alerts
SELECT customer_id, alert_no, event_id, event_time, rule, severity, drift_days
FROM raised_alerts
WHERE sequence = 'arrival'
