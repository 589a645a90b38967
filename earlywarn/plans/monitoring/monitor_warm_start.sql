-- uses: raised_alerts
SELECT event_id AS line_id, rule, customer_id, event_time, severity, drift_days, stream_zone
FROM raised_alerts
WHERE sequence = 'warm' AND is_live
