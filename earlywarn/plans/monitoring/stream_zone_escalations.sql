-- uses: applied_events
SELECT
    customer_id,
    stream_zone AS to_zone,
    lag(stream_zone) OVER (PARTITION BY customer_id ORDER BY turn) AS from_zone,
    event_id,
    event_time,
    total_drift_days,
    failed_emi,
    if(txn_type = 'DEBIT_FAILED_NSF', 'failed_debit', 'drift') AS cause
FROM applied_events
WHERE sequence = 'arrival'
QUALIFY to_zone IS DISTINCT FROM from_zone
