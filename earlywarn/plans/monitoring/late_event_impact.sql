-- uses: final_states
WITH deliveries AS (
    SELECT
        customer_id,
        event_id > min(event_id) OVER (
            PARTITION BY customer_id, event_time, merchant_category, amount, txn_type, balance_after
        ) AS is_redelivery,
        event_time < max(event_time) OVER (PARTITION BY customer_id ORDER BY event_id) AS is_overtaken
    FROM bank_transactions
),
counts AS (
    SELECT
        customer_id,
        count(*) AS events,
        count(*) FILTER (is_redelivery) AS redelivered_events,
        count(*) FILTER (is_overtaken AND NOT is_redelivery) AS late_events
    FROM deliveries
    GROUP BY ALL
)
SELECT
    counts.*,
    live.salary_drift_total + live.utility_drift_total AS live_drift_days,
    len(live.risk_alerts) AS live_alerts,
    live.stream_zone AS live_zone,
    clean.salary_drift_total + clean.utility_drift_total AS clean_drift_days,
    len(clean.risk_alerts) AS clean_alerts,
    clean.stream_zone AS clean_zone,
    live_zone IS DISTINCT FROM clean_zone AS zone_differs
FROM counts
JOIN final_states live USING (customer_id)
JOIN final_states clean USING (customer_id)
WHERE live.sequence = 'arrival' AND clean.sequence = 'clean'
