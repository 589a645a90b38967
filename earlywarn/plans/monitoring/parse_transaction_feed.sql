-- uses: checked_feed_lines
SELECT
    line_id,
    event ->> 'customer_id' AS customer_id,
    to_timestamp(epoch(utc_time)) AS event_time,
    event ->> 'merchant_category' AS merchant_category,
    TRY_CAST(event ->> 'amount' AS DOUBLE) AS amount,
    event ->> 'type' AS txn_type,
    TRY_CAST(event ->> 'balance_after' AS DOUBLE) AS balance_after
FROM checked_feed_lines
WHERE reason IS NULL
