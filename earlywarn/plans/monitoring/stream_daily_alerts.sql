-- uses: stream_alert_log
SELECT
    make_timestamp(epoch_us(event_time))::DATE AS alert_date,
    rule,
    count(*) AS alerts,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(drift_days), 0)::BIGINT AS drift_days
FROM stream_alert_log
GROUP BY ALL
